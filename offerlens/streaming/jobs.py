"""Streaming jobs over the click stream, the search log, stored offers and
arriving response files.

Counts use Spark's own state: a watermark bounded by the allowed lateness,
copy removal on (id, event time) so copies leave the state once the watermark
passes, and windowed counts emitted in update mode into a keyed batch log.
Click bursts need merging of gaps across late data, which session windows
cannot emit in update mode, so they keep per-session state in
``applyInPandasWithState``. Tables that must take every row exactly once keep that
knowledge in the sink: summaries are compared with those of earlier batches, and
landed offers and the newest search per request are merged into the partitions
of their table that a batch touches.
"""

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from offerlens.operators.fares import price_alerts, search_fares
from offerlens.operators.landing import land_in, landed_rows, read_for
from offerlens.operators.requests import check_requests
from offerlens.operators.summary import summarize_rows
from offerlens.sources import responses
from offerlens.streaming.sinks import BATCH, BatchLog, MergedTable
from offerlens.functions.times import epoch_micros, instant, wall_clock, wall_clock_from_micros

# Lateness bounds of the sources plus one hour of margin: rows up to this late
# are never dropped; state is kept that long.
ACTION_LATENESS = "7 hours"
REQUEST_LATENESS = "37 hours"


def action_counts(actions: DataFrame, lateness: str = ACTION_LATENESS,
                  window: str = "10 minutes") -> DataFrame:
    """Distinct clicks per action in tumbling windows of ``action_at`` (update mode)."""
    timed = actions.withColumn("_t", instant("action_at")).withWatermark("_t", lateness)
    return (timed.dropDuplicates(["action_id", "_t"])
            .groupBy(F.window("_t", window).alias("w"), "action")
            .agg(F.count(F.lit(1)).alias("clicks"))
            .select(wall_clock("w.start").alias("window_start"), "action", "clicks"))


def request_counts(requests: DataFrame, lateness: str = REQUEST_LATENESS,
                   window: str = "1 hour") -> DataFrame:
    """Valid requests per hour of ``requested_at`` and route, each request_id
    once even when its copies arrive apart (update mode)."""
    checked = check_requests(requests).where("valid")
    timed = checked.withColumn("_t", instant("requested_at")).withWatermark("_t", lateness)
    return (timed.dropDuplicates(["request_id", "_t"])
            .groupBy(F.window("_t", window).alias("w"), "origin", "destination")
            .agg(F.count(F.lit(1)).alias("requests"))
            .select(wall_clock("w.start").alias("window_start"), "origin", "destination",
                    "requests"))


BURSTS = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("burst_start_us", T.LongType()),
    T.StructField("burst_end_us", T.LongType()),
    T.StructField("actions", T.LongType()),
    T.StructField("final", T.BooleanType()),
])

BURST_STATE = T.StructType([T.StructField("open_actions", T.StringType())])


def _burst_tracker(gap_us: int):
    """The per-session state function of :func:`session_bursts`.

    State: the session's distinct actions (id -> event time) that belong to
    bursts which may still change. A burst is final once the watermark is past
    its end plus the gap: no action that could still arrive can join it.
    Defined in a factory so that workers receive it by value.
    """
    def track(key, batches, state):
        open_actions = json.loads(state.get[0]) if state.exists else {}
        for pdf in batches:
            for aid, t in zip(pdf["action_id"], pdf["_us"]):
                open_actions[str(int(aid))] = int(t)
        watermark_us = state.getCurrentWatermarkMs() * 1000
        bursts, current = [], None
        for aid, t in sorted(open_actions.items(), key=lambda kv: (kv[1], kv[0])):
            if current is not None and t - current[1] <= gap_us:
                current[1] = t
                current[2].append(aid)
            else:
                current = [t, t, [aid]]
                bursts.append(current)
        rows, still_open = [], {}
        for start, end, ids in bursts:
            final = end + gap_us < watermark_us
            rows.append((key[0], start, end, len(ids), final))
            if not final:
                still_open.update({i: open_actions[i] for i in ids})
        if still_open:
            state.update((json.dumps(still_open),))
            newest_end = max(still_open.values())
            state.setTimeoutTimestamp((newest_end + gap_us) // 1000 + 1)
        else:
            state.remove()
        yield pd.DataFrame(rows, columns=BURSTS.fieldNames())

    return track


def session_bursts(actions: DataFrame, gap_minutes: int = 30,
                   lateness: str = ACTION_LATENESS) -> DataFrame:
    """Bursts of clicks per session: a gap over ``gap_minutes`` starts a new one.

    Emits, for every session touched in a batch, its final bursts (``final``
    true, emitted once) and its still-open bursts as they stand now; see
    :func:`current_bursts` for reading the result.
    """
    gap_us = int(gap_minutes) * 60 * 1_000_000
    timed = (actions.withColumn("_t", instant("action_at"))
             .withColumn("_us", epoch_micros("action_at"))
             .withWatermark("_t", lateness)
             .select("session_id", "action_id", "_t", "_us"))
    return timed.groupBy("session_id").applyInPandasWithState(
        _burst_tracker(gap_us), BURSTS, BURST_STATE, "update",
        GroupStateTimeout.EventTimeTimeout)


def current_bursts(log: BatchLog, spark: SparkSession) -> DataFrame:
    """Resolve a burst log: every final burst, plus the open bursts a session had
    in the newest batch that touched it."""
    rows = log.read(spark)
    newest = rows.groupBy("session_id").agg(F.max(BATCH).alias("_newest"))
    picked = (rows.join(newest, "session_id")
              .where(F.col("final") | (F.col(BATCH) == F.col("_newest"))))
    return (picked.select("session_id", "burst_start_us", "burst_end_us", "actions").distinct()
            .select("session_id",
                    wall_clock_from_micros("burst_start_us").alias("burst_start"),
                    wall_clock_from_micros("burst_end_us").alias("burst_end"),
                    "actions"))


SUMMARY_LOG = T.StructType([
    T.StructField("search_id", T.StringType()),
    T.StructField("offer_id", T.StringType()),
    T.StructField("offer_pos", T.IntegerType()),
    T.StructField("departure", T.StringType()),
    T.StructField("arrival", T.StringType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("stops", T.LongType()),
    T.StructField("price", T.StringType()),
    T.StructField("fetched_day", T.DateType()),
])


def summary_appender(log: BatchLog):
    """foreachBatch function appending each batch's new offer summaries.

    A summary is new when no earlier batch wrote its (search_id, offer_pos).
    The log is partitioned by fetch day and copies share the fetch day, so the
    earlier rows are first cut to the batch's days with a semi-join on the
    partition column, which Spark turns into dynamic partition pruning: only
    those days' folders are read.
    """
    def append(offers: DataFrame, batch_id: int) -> None:
        spark = offers.sparkSession
        rows = (summarize_rows(offers, fetched_day=F.to_date("fetched_at"))
                .select(*SUMMARY_LOG.fieldNames()).distinct()).persist()
        days = rows.select("fetched_day").distinct()
        earlier = (log.before(spark, batch_id)
                   .join(days, "fetched_day", "left_semi")
                   .select("search_id", "offer_pos", "fetched_day"))
        fresh = rows.join(earlier, ["search_id", "offer_pos", "fetched_day"], "left_anti")
        log.write(fresh, batch_id)
        rows.unpersist()

    return append


# One row per request. found holds the few searches made for it, so that a search that
# arrives twice counts once.
LATEST_SEARCH = T.StructType([
    T.StructField("id_range", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("search_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("found", T.ArrayType(T.StringType())),
])

# Request ids in one partition: three days, as ids count milliseconds above their low 22
# bits. New searches mostly answer new requests, so that a batch touches few ranges.
REQUEST_RANGE = 1 << 50


def latest_search_table(folder: str) -> MergedTable:
    return MergedTable(folder, LATEST_SEARCH, partition="id_range", key="request_id")


def latest_search_upserter(table: MergedTable, span: int = REQUEST_RANGE):
    """foreachBatch function keeping the newest search of every request.

    The newest has the largest fetched_at, then the larger search_id, even when an older
    search arrives after it. Only the ranges of request ids in the batch are rewritten, and
    a batch that is run again changes nothing.
    """
    def upsert(offers: DataFrame, batch_id: int) -> None:
        spark = offers.sparkSession
        arrived = (offers.where(F.col("request_id").isNotNull())
                   .groupBy(F.floor(F.col("request_id") / span).alias("id_range"), "request_id")
                   .agg(F.max(F.struct("fetched_at", "search_id")).alias("newest"),
                        F.collect_set("search_id").alias("found"))).persist()
        ranges = [r[0] for r in arrived.select("id_range").distinct().collect()]
        if ranges:
            known = table.partitions(spark, ranges).select(
                "id_range", "request_id", F.struct("fetched_at", "search_id").alias("newest"), "found")
            merged = (known.unionByName(arrived).groupBy("id_range", "request_id")
                      .agg(F.max("newest").alias("newest"),
                           F.array_distinct(F.flatten(F.collect_list("found"))).alias("found")))
            table.replace(merged.select("id_range", "request_id", "newest.search_id", "newest.fetched_at", "found"), ranges)
        arrived.unpersist()

    return upsert


QUARANTINE = T.StructType([
    T.StructField("search_id", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("body_chars", T.LongType()),
])

def response_lander(quarantine: BatchLog, table: MergedTable, stored: DataFrame):
    """foreachBatch function landing each batch of response files in the offer table.

    The first batch makes the table, together with the ``stored`` offers. Unreadable files
    go to ``quarantine`` with their path. Each file is parsed once.
    """
    def land(files: DataFrame, batch_id: int) -> None:
        read = read_for(files, table.layout)
        quarantine.write(responses.rejects_of(read), batch_id)
        land_in(table, stored, landed_rows(read, table.layout))

    return land


SEARCHED = [
    T.StructField("origin", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("departure_date", T.DateType()),
    T.StructField("adults", T.IntegerType()),
]

WATCHING_REQUEST = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    *SEARCHED,
])

SEEN_FARE = T.StructType([
    T.StructField("search_id", T.StringType()),
    *SEARCHED,
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("min_eur", T.DecimalType(18, 2)),
])


def request_watcher(log: BatchLog):
    """foreachBatch function logging the valid requests of each batch."""
    def watch(requests: DataFrame, batch_id: int) -> None:
        valid = check_requests(requests).where("valid")
        log.write(valid.select(*WATCHING_REQUEST.fieldNames()).distinct(), batch_id)

    return watch


def fare_logger(log: BatchLog):
    """foreachBatch function logging the cheapest euro amount of each search of a batch."""
    def note(offers: DataFrame, batch_id: int) -> None:
        log.write(search_fares(offers), batch_id)

    return note


def current_alerts(requests: BatchLog, fares: BatchLog, spark: SparkSession) -> DataFrame:
    """The alerts that all requests and fares seen so far give.

    A late fare can add, change or withdraw alerts, so they follow from the logs. A
    search whose offers came in several batches has its lowest amount of all.
    """
    seen = fares.read(spark).groupBy(*SEEN_FARE.fieldNames()[:-1]).agg(F.min("min_eur").alias("min_eur"))
    return price_alerts(requests.read(spark).drop(BATCH).distinct(), seen)
