"""Streaming jobs over tables split into files that arrive one by one.

Each table is cut, in table order, into files; the stream takes one file per
micro-batch. The job is stopped after part of the files and started again on
the same checkpoint; once caught up, its table must equal the batch reference.
Jobs with a watermark run on a scale whose rows arrive within the promised
lateness; the odd scale, whose rows are in no time order, tests the jobs whose
copy removal lives in the sink.
"""

import os

import pyarrow.parquet as pq
import pytest

from offerlens import schema
from offerlens.plans import offers, requests, streams
from offerlens.sources import tables
from offerlens.streaming.jobs import SUMMARY_LOG, summary_appender
from offerlens.streaming.sinks import BatchLog
from tests.oracle import assert_same, data_dir, duck

PIECES = 4


def _split(scale: str, table: str, folder: str) -> list[str]:
    data = pq.read_table(os.path.join(data_dir(scale), f"{table}.parquet"))
    step = -(-data.num_rows // PIECES)
    os.makedirs(folder)
    paths = []
    for i in range(PIECES):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(data.slice(i * step, step), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        paths.append(path)
    return paths


def test_replayed_batch_adds_nothing(spark, scratch):
    offers_df = tables.stored_offers(spark, data_dir("sf0.001"))
    log = BatchLog(os.path.join(scratch, "summaries"), SUMMARY_LOG, partitions=["fetched_day"])
    append = summary_appender(log)
    append(offers_df, 0)
    append(offers_df.limit(500), 1)
    append(offers_df.limit(500), 1)
    append(offers_df, 2)
    rows = log.read(spark)
    assert rows.count() == rows.select("search_id", "offer_pos").distinct().count()
    assert rows.where("batch_id > 0").count() == 0


def test_burst_gap_of_exactly_thirty_minutes_stays_in_one_burst(spark, scratch):
    import datetime as dt
    t0 = dt.datetime(2026, 1, 5, 8, 0, 0)
    # Made-up clicks of one session; the last one is repeated.
    clicks = [(1, 9, t0), (2, 9, t0 + dt.timedelta(minutes=30)),
              (3, 9, t0 + dt.timedelta(minutes=60, microseconds=1)),
              (3, 9, t0 + dt.timedelta(minutes=60, microseconds=1))]
    rows = [(a, s, at, "sort", 1, None) for a, s, at in clicks]
    folder = os.path.join(scratch, "clicks")
    spark.createDataFrame(rows, schema.VIEW_ACTION).coalesce(1).write.parquet(folder)
    source = tables.stream_folder(spark, folder, schema.VIEW_ACTION)
    bursts = streams.stream_session_activity(spark, data_dir("sf0.001"),
                                             out_dir=os.path.join(scratch, "job"), source=source)
    got = sorted((r.burst_start, r.burst_end, r.actions) for r in bursts.collect())
    assert got == [(t0, t0 + dt.timedelta(minutes=30), 2),
                   (t0 + dt.timedelta(minutes=60, microseconds=1),
                    t0 + dt.timedelta(minutes=60, microseconds=1), 1)]


def test_stream_reads_a_table_of_part_files(spark, scratch):
    folder = f"{scratch}/view_actions.parquet"
    rows = spark.range(40).selectExpr("id AS action_id", "'sort' AS action")
    rows.repartition(4).write.parquet(folder)
    stream = tables.stream_table(spark, scratch, "view_actions", rows.schema)
    query = (stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/state")
             .trigger(availableNow=True).start(f"{scratch}/copy"))
    query.awaitTermination(120)
    assert spark.read.parquet(f"{scratch}/copy").count() == 40


def test_price_alerts_after_restart_equal_batch(spark, scratch):
    arriving = os.path.join(scratch, "arriving")
    paths = _split("odd", "flight_offers", os.path.join(scratch, "all"))
    os.makedirs(arriving)
    for batch in (paths[2:], paths[:2]):
        for p in batch:
            os.link(p, os.path.join(arriving, os.path.basename(p)))
        arrived = tables.stream_folder(spark, arriving, schema.STORED_OFFER, files_per_batch=1)
        alerts = streams.stream_price_alerts(spark, data_dir("odd"), os.path.join(scratch, "job"), offers=arrived)
    assert_same(alerts, duck(data_dir("odd")), streams.STREAM_PRICE_ALERTS_SQL)
