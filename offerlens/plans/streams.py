"""Streaming jobs run over a tables folder until they have caught up.

Each job reads its table as a stream, writes micro-batches into logs under a
run folder (``out_dir``, by default a new folder under the checkpoint folder),
keeps its progress in a checkpoint there, and returns the table the logs
resolve to. Calling a job again with the same ``out_dir`` resumes where it
stopped.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from offerlens import schema
from offerlens.operators import landing
from offerlens.plans.reference_sql import OFFER_SEGMENTS, SEARCH_FARES, VALID_REQUESTS, with_ctes
from offerlens.sources import tables
from offerlens.storage import run_folder
from offerlens.streaming import jobs
from offerlens.streaming.sinks import BatchLog, run_until_caught_up

ACTION_COUNTS = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("action", T.StringType()),
    T.StructField("clicks", T.LongType()),
])

REQUEST_COUNTS = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("origin", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("requests", T.LongType()),
])


def _out(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir or run_folder(spark, job)


def stream_action_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         source: DataFrame | None = None) -> DataFrame:
    """Clicks per action in ten-minute windows from the click stream."""
    out = _out(spark, "stream_action_counts", out_dir)
    stream = source if source is not None else tables.stream_table(
        spark, tables_dir, "view_actions", schema.VIEW_ACTION)
    log = BatchLog(f"{out}/counts", ACTION_COUNTS)
    run_until_caught_up(jobs.action_counts(stream), log.write, f"{out}/checkpoint", "update")
    return log.latest(spark, ["window_start", "action"])


def stream_request_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          source: DataFrame | None = None) -> DataFrame:
    """Valid requests per hour and route from the search log stream."""
    out = _out(spark, "stream_request_counts", out_dir)
    stream = source if source is not None else tables.stream_table(
        spark, tables_dir, "search_requests", schema.SEARCH_REQUEST)
    log = BatchLog(f"{out}/counts", REQUEST_COUNTS)
    run_until_caught_up(jobs.request_counts(stream), log.write, f"{out}/checkpoint", "update")
    return log.latest(spark, ["window_start", "origin", "destination"])


def stream_session_activity(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            source: DataFrame | None = None) -> DataFrame:
    """Bursts of clicks per session (gaps over 30 minutes split them)."""
    out = _out(spark, "stream_session_activity", out_dir)
    stream = source if source is not None else tables.stream_table(
        spark, tables_dir, "view_actions", schema.VIEW_ACTION)
    log = BatchLog(f"{out}/bursts", jobs.BURSTS)
    run_until_caught_up(jobs.session_bursts(stream), log.write, f"{out}/checkpoint", "update")
    return jobs.current_bursts(log, spark)


def stream_search_summaries(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            source: DataFrame | None = None) -> DataFrame:
    """Offer summaries kept current as stored offers arrive."""
    out = _out(spark, "stream_search_summaries", out_dir)
    stream = source if source is not None else tables.stream_table(
        spark, tables_dir, "flight_offers", schema.STORED_OFFER)
    log = BatchLog(f"{out}/summaries", jobs.SUMMARY_LOG, partitions=["fetched_day"])
    run_until_caught_up(stream, jobs.summary_appender(log), f"{out}/checkpoint")
    return log.read(spark).select("search_id", "offer_id", "offer_pos", "departure", "arrival",
                                  "carrier", "stops", "price")


def stream_latest_search_per_request(spark: SparkSession, tables_dir: str,
                                     out_dir: str | None = None,
                                     source: DataFrame | None = None) -> DataFrame:
    """A table keyed by request_id holding each request's newest stored search."""
    out = _out(spark, "stream_latest_search_per_request", out_dir)
    stream = source if source is not None else tables.stream_table(
        spark, tables_dir, "flight_offers", schema.STORED_OFFER)
    table = jobs.latest_search_table(f"{out}/latest")
    run_until_caught_up(stream.select("request_id", "search_id", "fetched_at"),
                        jobs.latest_search_upserter(table), f"{out}/checkpoint")
    return table.read(spark).select("request_id", "search_id", "fetched_at",
                                    F.size("found").cast("long").alias("searches"))


def stream_ingest_responses(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            source: DataFrame | None = None) -> DataFrame:
    """Land response files as they arrive and merge them into the stored offers."""
    out = _out(spark, "stream_ingest_responses", out_dir)
    stored = tables.full_stored_offers(spark, tables_dir)
    stream = source if source is not None else tables.stream_table(
        spark, tables_dir, "offer_responses", schema.RESPONSE_FILE)
    quarantine = BatchLog(f"{out}/quarantine", jobs.QUARANTINE)
    table = landing.offer_table(f"{out}/offers", stored.schema)
    run_until_caught_up(stream, jobs.response_lander(quarantine, table, stored), f"{out}/checkpoint")
    if not table.exists(spark):  # no file has arrived yet
        table.create(landing.newest_searches(stored), dealt=True)
    return table.read(spark).where("offer_pos is not null").select(
        "search_id", "offer_pos", "request_id", "fetched_at", F.col("id").alias("offer_id"))


def stream_price_alerts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        requests: DataFrame | None = None,
                        offers: DataFrame | None = None) -> DataFrame:
    """An alert for each new lowest fare of a trip after a user searched for it."""
    out = _out(spark, "stream_price_alerts", out_dir)
    if requests is None:
        requests = tables.stream_table(spark, tables_dir, "search_requests", schema.SEARCH_REQUEST)
    if offers is None:
        offers = tables.stream_table(spark, tables_dir, "flight_offers", schema.STORED_OFFER)
    watching = BatchLog(f"{out}/requests", jobs.WATCHING_REQUEST)
    fares = BatchLog(f"{out}/fares", jobs.SEEN_FARE)
    run_until_caught_up(requests, jobs.request_watcher(watching), f"{out}/checkpoint/requests")
    run_until_caught_up(offers, jobs.fare_logger(fares), f"{out}/checkpoint/fares")
    return jobs.current_alerts(watching, fares, spark)


# Reference SQL: each stream, once caught up, equals a batch statement.
STREAM_ACTION_COUNTS_SQL = """
SELECT TIMESTAMP '1970-01-01' + to_microseconds((epoch_us(action_at) // 600000000) * 600000000)
         AS window_start,
       action, count(DISTINCT action_id) AS clicks
FROM view_actions GROUP BY ALL
"""

STREAM_SESSION_ACTIVITY_SQL = """
WITH a AS (SELECT DISTINCT session_id, action_id, action_at FROM view_actions),
g AS (
  SELECT *, CASE WHEN epoch_us(action_at) - epoch_us(lag(action_at) OVER w) <= 1800000000
                 THEN 0 ELSE 1 END AS starts
  FROM a WINDOW w AS (PARTITION BY session_id ORDER BY action_at, action_id)
),
b AS (SELECT *, sum(starts) OVER (PARTITION BY session_id ORDER BY action_at, action_id) AS burst
      FROM g)
SELECT session_id, min(action_at) AS burst_start, max(action_at) AS burst_end,
       count(DISTINCT action_id) AS actions
FROM b GROUP BY session_id, burst
"""

STREAM_REQUEST_COUNTS_SQL = with_ctes(VALID_REQUESTS) + """
SELECT TIMESTAMP '1970-01-01' + to_microseconds((epoch_us(requested_at) // 3600000000) * 3600000000)
         AS window_start,
       origin, destination, count(*) AS requests
FROM valid_requests GROUP BY ALL
"""

STREAM_PRICE_ALERTS_SQL = with_ctes(VALID_REQUESTS, OFFER_SEGMENTS, SEARCH_FARES) + """,
watched AS (
  SELECT r.request_id, f.search_id, f.fetched_at, f.min_eur AS fare,
         min(f.min_eur) OVER (PARTITION BY r.request_id ORDER BY f.fetched_at, f.search_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_fare
  FROM valid_requests r JOIN fares f USING (origin, destination, departure_date, adults)
  WHERE f.min_eur IS NOT NULL AND f.fetched_at >= r.requested_at
    AND CAST(f.fetched_at AS DATE) <= f.departure_date
)
SELECT request_id, search_id, fetched_at, previous_fare, fare FROM watched WHERE fare < previous_fare
"""
