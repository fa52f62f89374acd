"""Ordering and paging of summaries, per search (or per any key list ``per``).

Row numbers come from ``row_number()`` over a window partitioned by the search,
so one exchange on the search key serves numbering, counting and page grouping.
A search is one provider response, which bounds a window partition. Every order
ends with ``offer_pos`` (or the given tiebreak), so ties keep response order and
results do not depend on partitioning.
"""

from pyspark.sql import Column, DataFrame, Window, functions as F

from offerlens.functions import sort_key

# The five result columns in table order; a column index refers to this order.
RESULT_COLUMNS = ("departure", "arrival", "carrier", "stops", "price")

DEFAULT_PAGE_SIZE = 10


def _check_column(column: str) -> None:
    if column not in RESULT_COLUMNS:
        raise ValueError(f"cannot sort by {column!r}; expected one of {RESULT_COLUMNS}")


def _ordered(key: Column, ascending: bool) -> Column:
    return key.asc() if ascending else key.desc()


def number_rows(df: DataFrame, order: list[Column], per=("search_id",),
                name: str = "row_pos") -> DataFrame:
    """Add 0-based row numbers per ``per`` in the given order."""
    w = Window.partitionBy(*per).orderBy(*order)
    return df.withColumn(name, (F.row_number().over(w) - 1).cast("int"))


def text_order(column: str, ascending: bool = True) -> list[Column]:
    """Lower-cased cell text, a null read as the word ``null``, by code point."""
    _check_column(column)
    return [_ordered(sort_key(column), ascending)]


def typed_order(column: str, ascending: bool = True) -> list[Column]:
    """Order by value: stops as numbers; price by currency then amount; nulls last.

    Typed price order needs ``currency`` and ``amount`` columns next to the label.
    """
    _check_column(column)
    if column == "stops":
        key = F.col("stops")
        return [key.asc_nulls_last() if ascending else key.desc_nulls_last()]
    if column == "price":
        missing = F.col("price").isNull()
        cur, amt = F.col("currency"), F.col("amount")
        if ascending:
            return [missing.asc(), cur.asc_nulls_last(), amt.asc_nulls_last()]
        return [missing.asc(), cur.desc_nulls_last(), amt.desc_nulls_last()]
    return [F.col(column).isNull().asc(), _ordered(sort_key(column), ascending)]


def sort_results(summaries: DataFrame, column: str, ascending: bool = True,
                 per=("search_id",), tiebreak: str = "offer_pos") -> DataFrame:
    """Number each search's rows by one column as lower-cased text.

    ``1000.00EUR`` comes before ``99.00EUR`` and case does not matter. Ties keep
    ``tiebreak`` order in both directions.
    """
    return number_rows(summaries, text_order(column, ascending) + [F.col(tiebreak).asc()], per)


def sort_results_typed(summaries: DataFrame, column: str, ascending: bool = True,
                       per=("search_id",), tiebreak: str = "offer_pos") -> DataFrame:
    """Number each search's rows by value rather than text (see :func:`typed_order`)."""
    return number_rows(summaries, typed_order(column, ascending) + [F.col(tiebreak).asc()], per)


def stable_resort(summaries: DataFrame, clicks, per=("search_id",),
                  tiebreak: str = "offer_pos") -> DataFrame:
    """Apply header sorts in turn, each stable.

    ``clicks`` is a list of (column, ascending) from first to last. Stable sorts
    compose into one sort: the last click is the main key, the one before breaks
    its ties, and so on, then ``tiebreak``. All of it is one window.
    """
    order = []
    for column, ascending in reversed(list(clicks)):
        order += text_order(column, ascending)
    return number_rows(summaries, order + [F.col(tiebreak).asc()], per)


def toggle_sort(summaries: DataFrame, column: str, per=("search_id",),
                tiebreak: str = "offer_pos") -> DataFrame:
    """One header click: ascending, unless the rows already are; then descending.

    A search is already ascending when no row's key exceeds the next row's key in
    ``tiebreak`` order. Both windows share the exchange on ``per``.
    """
    _check_column(column)
    key = sort_key(column)
    current = Window.partitionBy(*per).orderBy(F.col(tiebreak))
    whole = Window.partitionBy(*per)
    marked = (
        summaries
        .withColumn("_key", key)
        .withColumn("_desc_step", F.coalesce(F.lag("_key").over(current) > F.col("_key"),
                                             F.lit(False)))
        .withColumn("direction", F.when(F.bool_or("_desc_step").over(whole), "asc")
                    .otherwise("desc"))
    )
    up = F.col("direction") == "asc"
    order = [F.when(up, F.col("_key")).asc(), F.when(~up, F.col("_key")).desc(),
             F.col(tiebreak).asc()]
    return number_rows(marked, order, per).drop("_key", "_desc_step")


def check_page(page: int, size: int) -> None:
    if page < 1:
        raise ValueError(f"page must be 1 or more, got {page}")
    if size < 1:
        raise ValueError(f"page size must be 1 or more, got {size}")


def page_slice(summaries: DataFrame, page: int, size: int = DEFAULT_PAGE_SIZE,
               column: str | None = None, ascending: bool = True, per=("search_id",),
               tiebreak: str = "offer_pos") -> DataFrame:
    """Rows ``size*(page-1) <= row_pos < size*page`` of every search.

    Without a column the order is ``tiebreak``. The filter is on ``row_number``
    itself, so the planner can apply a per-partition group limit before the
    exchange for the first pages. A page past the end gives nothing; page or size
    below 1 raises ``ValueError``.
    """
    check_page(page, size)
    order = (text_order(column, ascending) if column else []) + [F.col(tiebreak).asc()]
    w = Window.partitionBy(*per).orderBy(*order)
    rn = F.row_number().over(w)
    return (
        summaries.withColumn("_rn", rn)
        .where((F.col("_rn") > size * (page - 1)) & (F.col("_rn") <= size * page))
        .withColumn("row_pos", (F.col("_rn") - 1).cast("int"))
        .drop("_rn")
    )


def first_page(summaries: DataFrame, column: str | None = None, ascending: bool = True,
               size: int = DEFAULT_PAGE_SIZE, per=("search_id",),
               tiebreak: str = "offer_pos") -> DataFrame:
    """Top ``size`` rows of every search under a column sort (top-k per search)."""
    return page_slice(summaries, 1, size, column, ascending, per, tiebreak)


def page_count(summaries: DataFrame, size: int = DEFAULT_PAGE_SIZE,
               per=("search_id",)) -> DataFrame:
    """Rows, pages (rows over size, rounded up) and rows on the last page.

    A plain grouped count, combined map-side; searches without rows are absent.
    """
    check_page(1, size)
    rows = F.count(F.lit(1))
    return (
        summaries.groupBy(*per).agg(rows.alias("rows"))
        .withColumn("pages", F.ceil(F.col("rows") / F.lit(size)).cast("bigint"))
        .withColumn("last_page_rows", F.col("rows") - F.lit(size) * (F.col("pages") - 1))
    )
