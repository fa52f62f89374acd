"""Stored offers arranged for searching: one bucket holds all offers of a search's values.

A search then reads one bucket instead of the whole table, and within its files only the row
groups around its values. Matching requests moves only the requests, as the offers already
lie where the join needs them.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: The searched values as one text, by which rows are dealt to buckets and sorted.
SEARCHED = "searched"


def searched(origin: Column, destination: Column, departure_date: Column, adults: Column) -> Column:
    """The searched values as one text, different for different values; null if one is null."""
    return F.concat(departure_date.cast("string"), F.lit(" "), adults.cast("string"), F.lit(" "),
                    F.length(origin).cast("string"), F.lit(" "), origin, destination)


def _searched_columns() -> Column:
    return searched(*(F.col(c) for c in ("origin", "destination", "departure_date", "adults")))


def arrange_offers(offers: DataFrame, table: str, buckets: int, row_group_bytes: int = 16 << 20) -> DataFrame:
    """Write offers as the catalog table ``table``, one sorted file for each bucket.

    Choose ``buckets`` so that a bucket's offers fit a task, and at least as many as the
    session's shuffle partitions: with fewer, Spark may move the offers again for a join.
    """
    (offers.withColumn(SEARCHED, _searched_columns())
     .repartition(buckets, SEARCHED)
     .write.mode("overwrite").format("parquet").option("parquet.block.size", row_group_bytes)
     .bucketBy(buckets, SEARCHED).sortBy(SEARCHED).saveAsTable(table))
    return offers.sparkSession.table(table)


def find_offers(spark: SparkSession, table: str, origin: str, destination: str,
                departure_date: dt.date, adults: int = 1) -> DataFrame:
    """The offers of one route, date and traveller count, read from their bucket alone."""
    text = f"{departure_date.isoformat()} {adults} {len(origin)} {origin}{destination}"
    return spark.table(table).where(F.col(SEARCHED) == F.lit(text)).drop(SEARCHED)


def match_arranged(requests: DataFrame, table: str) -> DataFrame:
    """Pair each request with every distinct offer for its values, as
    :func:`offerlens.operators.search.match_requests` does, without moving the offers."""
    offers = requests.sparkSession.table(table).select("search_id", "offer_pos", SEARCHED).distinct()
    return (requests.select("request_id", _searched_columns().alias(SEARCHED))
            .join(offers, SEARCHED).select("request_id", "search_id", "offer_pos"))
