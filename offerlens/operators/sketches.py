"""Daily sketches of prices and sessions: reports over any span of days without its rows.

Each day keeps one small sketch per group. Sketches of several days merge into that of the
whole span, so a report over a year reads 365 sketches for a group instead of its offers.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from offerlens.operators.stats import ROUTE

#: Quantile sketches of this size miss a rank by less than half a percent of the rows.
PRICE_K = 1000
#: Distinct counts from 2^12 registers have a standard error of about 1.6 %.
SESSION_LG_K = 12


def daily_prices(priced: DataFrame) -> DataFrame:
    """(day, route, currency, offers, sketch) of the offers fetched each day.

    ``priced`` has the rows of :func:`offerlens.operators.stats.priced_summaries` with fetched_at.
    """
    return (priced.groupBy(F.to_date("fetched_at").alias("day"), *ROUTE, "currency")
            .agg(F.count("*").alias("offers"),
                 F.kll_sketch_agg_double(F.col("amount").cast("double"), PRICE_K).alias("sketch")))


def daily_sessions(valid: DataFrame) -> DataFrame:
    """(day, route, sketch) of the sessions that searched each day; copied requests don't matter."""
    return (valid.groupBy(F.to_date("requested_at").alias("day"), *ROUTE)
            .agg(F.hll_sketch_agg("session_id", SESSION_LG_K).alias("sketch")))


def store_days(daily: DataFrame, folder: str) -> None:
    """Write daily sketches, replacing those of the same days and leaving all other days alone."""
    (daily.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(folder))


def read_days(spark: SparkSession, folder: str, first: dt.date, last: dt.date) -> DataFrame:
    """The stored sketches from ``first`` to ``last``, both included; no other day is read."""
    return spark.read.parquet(folder).where(F.col("day").between(F.lit(first), F.lit(last)))


def price_quantiles(daily: DataFrame) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile amount per route and currency over all given days."""
    merged = (daily.groupBy(*ROUTE, "currency")
              .agg(F.sum("offers").alias("offers"), F.kll_merge_agg_double("sketch", PRICE_K).alias("sketch")))
    quantiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name)
                 for name, q in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9))]
    return merged.select(*ROUTE, "currency", "offers", *quantiles)


def distinct_sessions(daily: DataFrame) -> DataFrame:
    """Estimated distinct sessions per route over all given days; one that returns counts once."""
    return (daily.groupBy(*ROUTE)
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("sessions_estimate")))
