"""Offers arranged in buckets, and outdated offers moved to the archive."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from offerlens.operators import archive, search
from offerlens.operators.requests import valid_requests
from offerlens.sources import arranged, tables
from tests.oracle import data_dir, spark_rows


@pytest.fixture()
def table(spark):
    name = "arranged_offers_test"
    offers = tables.full_stored_offers(spark, data_dir("sf0.001"))
    arranged.arrange_offers(offers, name, buckets=16, row_group_bytes=1 << 16)
    yield name
    spark.sql(f"DROP TABLE {name}")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_search_reads_one_bucket(spark, table):
    offers = spark.table(table)
    o = offers.where("adults = 1").first()
    found = arranged.find_offers(spark, table, o["origin"], o["destination"], o["departure_date"])
    spark.conf.set("spark.sql.files.openCostInBytes", str(1 << 30))  # one task for each file
    try:
        assert found.rdd.getNumPartitions() == 1 < offers.rdd.getNumPartitions()
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
    wanted = search.filter_offers(offers.drop(arranged.SEARCHED), o["origin"], o["destination"], o["departure_date"])
    assert found.count() and spark_rows(found) == spark_rows(wanted)


def test_matching_requests_leaves_offers_in_place(spark, table):
    offers = tables.stored_offers(spark, data_dir("sf0.001"))
    requests = valid_requests(tables.search_requests(spark, data_dir("sf0.001")))
    matched = arranged.match_arranged(requests, table)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        offer_side = _plan(arranged.match_arranged(requests, table)).split("SortMergeJoin", 1)[1]
        offer_side = offer_side[:offer_side.index(f"spark_catalog.default.{table}")].rsplit("+- Sort ", 1)[1]
        assert not re.search(r"\bExchange\b", offer_side)
        assert spark_rows(matched) == spark_rows(search.match_requests(requests, offers))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_searched_text_tells_codes_apart(spark):
    codes = spark.createDataFrame([("AB", "C"), ("A", "BC"), (None, "C")], "a string, b string")
    got = codes.select(arranged.searched(F.col("a"), F.col("b"), F.lit(dt.date(2026, 1, 2)), F.lit(1))).collect()
    assert [r[0] for r in got] == ["2026-01-02 1 2 ABC", "2026-01-02 1 1 ABC", None]


OFFER = "search_id string, request_id long, fetched_at timestamp_ntz, origin string, destination string, departure_date date, adults int, offer_pos int, id string"


def _offers(spark, rows):
    at = lambda day: dt.datetime(2026, 1, day)
    return spark.createDataFrame([(s, None, at(fetched), "AAA", to, dt.date(2026, 2, day), 1, pos, f"{s}{pos}")
                                  for s, fetched, to, day, pos in rows], OFFER)


def _places(df):
    return sorted((r["search_id"], r["offer_pos"], r["place"]) for r in df.collect())


ROWS = [("old", 1, "BBB", 5, 0), ("new", 2, "BBB", 5, 0), ("new", 2, "BBB", 5, 0), ("new", 2, "BBB", 5, 1),
        ("tie", 2, "BBB", 7, 0), ("win", 2, "BBB", 7, 0), ("past", 2, "CCC", 1, 0)]


def test_outdated_offers_move_to_the_archive(spark, scratch):
    stored, first = _offers(spark, ROWS), [("new", 0, "current"), ("new", 1, "current"), ("old", 0, "archive"),
                                           ("past", 0, "archive"), ("tie", 0, "archive"), ("win", 0, "current")]
    for _ in range(2):
        assert _places(archive.archive_offers(stored, scratch, dt.date(2026, 2, 2))) == first
    later = [(s, p, "archive" if s == "new" else place) for s, p, place in first]
    for _ in range(2):
        assert _places(archive.archive_offers(stored, scratch, dt.date(2026, 2, 6))) == later


def test_a_stopped_move_is_made_good(spark, scratch, monkeypatch):
    stored = _offers(spark, ROWS)
    archive.archive_offers(stored, scratch, dt.date(2026, 2, 2))
    replace, calls = archive.offer_table(scratch, stored.schema).__class__.replace, []

    def stop_at_second(self, rows, values):
        calls.append(values)
        if len(calls) == 2:
            raise InterruptedError
        replace(self, rows, values)

    with monkeypatch.context() as patch:
        patch.setattr("offerlens.streaming.sinks.MergedTable.replace", stop_at_second)
        with pytest.raises(InterruptedError):
            archive.archive_offers(stored, scratch, dt.date(2026, 2, 6))
    got = _places(archive.archive_offers(stored, scratch, dt.date(2026, 2, 6)))
    assert [p for _, _, p in got] == ["archive"] * 5 + ["current"] and len(got) == 6


def test_offers_move_once_to_find_their_place(spark):
    stored = tables.full_stored_offers(spark, data_dir("odd"))
    plan = archive.with_place(stored, dt.date(2026, 5, 1))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
