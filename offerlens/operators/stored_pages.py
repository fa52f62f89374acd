"""Result pages that are numbered once and then read without sorting."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from offerlens.operators import ordering


def store_pages(summaries: DataFrame, folder: str, column: str | None = None, ascending: bool = True,
                row_group_bytes: int = 16 << 20) -> None:
    """Write every search's summaries with their row_pos, sorted by position and search.

    Rows of equal positions lie together over all searches, so one page of every search is one
    stretch of the files, and one page of a single search a few rows of it. The order is
    that of :func:`offerlens.operators.ordering.page_slice` with the same arguments.
    """
    order = (ordering.text_order(column, ascending) if column else []) + [F.col("offer_pos").asc()]
    (ordering.number_rows(summaries, order)
     .repartitionByRange("row_pos", "search_id").sortWithinPartitions("row_pos", "search_id")
     .write.mode("overwrite").option("parquet.block.size", row_group_bytes).parquet(folder))


def read_page(spark: SparkSession, folder: str, page: int, size: int = ordering.DEFAULT_PAGE_SIZE,
              search_id: str | None = None) -> DataFrame:
    """One page of every search, or of one, from the files of :func:`store_pages`.

    Page numbers start at 1; a page past the end gives nothing.
    """
    ordering.check_page(page, size)
    rows = spark.read.parquet(folder).where((F.col("row_pos") >= size * (page - 1)) & (F.col("row_pos") < size * page))
    return rows if search_id is None else rows.where(F.col("search_id") == F.lit(search_id))
