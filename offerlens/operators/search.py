"""Searching stored offers: by literal route and date, or for a table of requests."""

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from offerlens.functions import amount
from offerlens.operators import ordering, summary
from offerlens.storage import partition_count

# The columns that identify what was searched.
SEARCH_VALUES = ["origin", "destination", "departure_date", "adults"]


def filter_offers(offers: DataFrame, origin: str, destination: str, departure_date,
                  adults: int = 1) -> DataFrame:
    """Stored offers whose route, date and traveller count equal the arguments.

    Codes compare exactly (case-sensitive). Literal equalities on top-level
    columns reach the Parquet scan as pushed filters.
    """
    if isinstance(departure_date, str):
        departure_date = dt.date.fromisoformat(departure_date)
    return offers.where(
        (F.col("origin") == F.lit(origin))
        & (F.col("destination") == F.lit(destination))
        & (F.col("departure_date") == F.lit(departure_date))
        & (F.col("adults") == F.lit(adults))
    )


def search_flights(offers: DataFrame, origin: str, destination: str, departure_date,
                   adults: int = 1, sort_by: str | None = None, ascending: bool = True,
                   page: int = 1, size: int = ordering.DEFAULT_PAGE_SIZE) -> DataFrame:
    """A request in, one sorted page of summaries per matching search out.

    Rows are numbered per search by the sort column as lower-cased text (or by
    offer_pos without one); several searches for the same values are numbered
    separately. A page below 1 raises ``ValueError``.
    """
    if page < 1:
        raise ValueError(f"page must be 1 or more, got {page}")
    if origin is None:
        # No request values (an empty table): an empty page of the right shape.
        return ordering.page_slice(summary.summarize_offers(offers.where(F.lit(False))), page, size)
    matching = filter_offers(offers, origin, destination, departure_date, adults)
    # one request's offers are few, so they needn't be counted
    summaries = summary.summarize_offers_by_search(matching, tasks=partition_count(offers.sparkSession))
    return ordering.page_slice(summaries, page, size, column=sort_by, ascending=ascending)


def searches(offers: DataFrame) -> DataFrame:
    """One row per stored search with its request, fetch time and searched values."""
    return offers.select("search_id", "request_id", "fetched_at", *SEARCH_VALUES).distinct()


def newest_search(searches_df: DataFrame, by) -> DataFrame:
    """Per ``by`` key, the search with the largest fetched_at, ties by larger search_id.

    ``max`` over a (fetched_at, search_id) struct is combined map-side, so a key
    with many searches is reduced before the exchange.
    """
    newest = F.max(F.struct("fetched_at", "search_id"))
    return (searches_df.groupBy(*by).agg(newest.alias("_n"))
            .select(*by, F.col("_n.search_id").alias("search_id"),
                    F.col("_n.fetched_at").alias("fetched_at")))


def match_requests(requests: DataFrame, offers: DataFrame) -> DataFrame:
    """Pair each request with every distinct stored offer for its values.

    ``requests`` holds normalised valid requests. The offer side is cut to its
    key columns and copies are removed before the join; a hot route on the
    offer side is split by the adaptive skew-join handling.
    """
    keyed = offers.select("search_id", "offer_pos", *SEARCH_VALUES).distinct()
    return (requests.select("request_id", *SEARCH_VALUES)
            .join(keyed, SEARCH_VALUES, "inner")
            .select("request_id", "search_id", "offer_pos"))


def answer_requests(requests: DataFrame, offers: DataFrame,
                    size: int = ordering.DEFAULT_PAGE_SIZE) -> DataFrame:
    """First page of the newest stored search for each request's values.

    Offers are summarised where they are read, and only the searches that answer
    somebody are paged. A page becomes one row keyed by the searched values, as the
    requests are, so both sides of the last join arrive by a shuffle and adaptive
    execution can split a trip that very many ask for.
    """
    newest = newest_search(searches(offers), SEARCH_VALUES)
    wanted = newest.join(requests.select(*SEARCH_VALUES).distinct(), SEARCH_VALUES, "left_semi")
    summaries = (summary.summarize_rows(offers, SEARCH_VALUES)
                 .join(wanted.select("search_id"), "search_id", "left_semi").distinct())
    row = ["row_pos", "search_id", "offer_id", "offer_pos", "departure", "arrival", "carrier", "stops", "price"]
    pages = (ordering.first_page(summaries, size=size).groupBy("search_id", *SEARCH_VALUES)
             .agg(F.collect_list(F.struct(*row)).alias("page")))
    return (requests.select("request_id", *SEARCH_VALUES)
            .join(pages.drop("search_id"), SEARCH_VALUES)
            .select("request_id", F.inline("page")))


def latest_search_per_request(offers: DataFrame) -> DataFrame:
    """Per non-null request_id: the newest search, its fetch time, and search count."""
    per_search = (offers.where(F.col("request_id").isNotNull())
                  .select("request_id", "search_id", "fetched_at").distinct())
    return (per_search.groupBy("request_id")
            .agg(F.max(F.struct("fetched_at", "search_id")).alias("_n"),
                 F.count(F.lit(1)).alias("searches"))
            .select("request_id", F.col("_n.search_id").alias("search_id"),
                    F.col("_n.fetched_at").alias("fetched_at"), "searches"))


def refresh_candidates(offers: DataFrame, as_of, max_age_hours: float = 24.0) -> DataFrame:
    """Newest search per searched values that is older than ``max_age_hours``.

    Only searches fetched at or before ``as_of`` count, and only departure dates
    on or after the day of ``as_of``.
    """
    text = as_of.isoformat(sep=" ") if isinstance(as_of, dt.datetime) else str(as_of)
    # Cast from text, so no time zone shifts the zone-less moment.
    as_of_col = F.lit(text).cast("timestamp_ntz")
    current = (searches(offers)
               .where((F.col("fetched_at") <= as_of_col)
                      & (F.col("departure_date") >= F.to_date(as_of_col))))
    age = F.timestamp_diff("MICROSECOND", F.col("fetched_at"), as_of_col) / F.lit(3_600_000_000.0)
    return (newest_search(current, SEARCH_VALUES)
            .withColumn("age_hours", age)
            .where(F.col("age_hours") > F.lit(float(max_age_hours))))


def price_change_between_fetches(offers: DataFrame) -> DataFrame:
    """Cheapest EUR amount per search compared with the request's previous search."""
    per_search = (offers.where(F.col("request_id").isNotNull())
                  .select("request_id", "search_id", "fetched_at").distinct())
    eur = (summary.summarize_offers(offers, currency=F.col("price.currency"),
                                    amount=amount("price"))
           .where((F.col("currency") == "EUR") & F.col("price").isNotNull())
           .groupBy("search_id").agg(F.min("amount").alias("min_eur")))
    w = Window.partitionBy("request_id").orderBy("fetched_at", "search_id")
    return (per_search.join(eur, "search_id", "left")
            .select("request_id", "search_id",
                    F.lag("search_id").over(w).alias("previous_search_id"),
                    "min_eur", F.lag("min_eur").over(w).alias("previous_min_eur"))
            .where(F.col("previous_search_id").isNotNull())
            .withColumn("change", (F.col("min_eur") - F.col("previous_min_eur"))
                        .cast("decimal(18,2)")))
