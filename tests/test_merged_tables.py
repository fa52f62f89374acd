"""Merging into partitioned tables: what a merge rewrites, and what a stopped one leaves."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from offerlens.operators import landing
from offerlens.plans import streams
from offerlens.sources import responses
from offerlens.streaming.jobs import latest_search_table, latest_search_upserter
from offerlens.streaming.sinks import MergedTable
from tests.edge_data import stored_offers

PATH = "landing/origin=AAA/destination=BBB/departure_date={}/adults=1/{}.json"


def _files(spark, items):
    """Made-up response files: (search_id, request_id, departure date, hour of arrival, body)."""
    return spark.createDataFrame(
        [(s, r, dt.datetime(2026, 1, 1, hour), PATH.format(day, s), body) for s, r, day, hour, body in items],
        "search_id string, request_id long, received_at timestamp_ntz, path string, body string")


def _rewritten(folder):
    return {os.path.join(at, n): os.stat(os.path.join(at, n)).st_mtime_ns
            for at, _, names in os.walk(folder) for n in names if n.endswith(".parquet")}


def _offers(df):
    return sorted((r.search_id, r.offer_pos) for r in df.collect())


FIRST = [("a1", 1, "2026-03-01", 1, '[{"id":"1"},{"id":"2"}]'), ("b1", 2, "2026-03-02", 1, '[{"id":"1"}]'),
         ("c1", None, "2026-03-02", 1, '[{"id":"1"}]'), ("d1", 3, "2026-03-03", 1, '[{"id":"1"}]')]


def test_landing_rewrites_only_the_dates_it_touches(spark, scratch):
    none = stored_offers(spark, [("x", "[]")])
    landing.ingest_responses(none, _files(spark, FIRST), scratch)
    before = _rewritten(f"{scratch}/rows")
    # request 1 is searched again for another date: its old date loses its only rows
    later = _files(spark, [("a2", 1, "2026-03-02", 2, '[{"id":"9"}]'), ("old", 2, "2026-03-02", 0, '[{"id":"7"}]')])
    for _ in range(2):
        merged = landing.ingest_responses(none, later, scratch)
        assert _offers(merged) == [("a2", 0), ("b1", 0), ("c1", 0), ("d1", 0)]
    after = _rewritten(f"{scratch}/rows")
    kept = {p for p in before if p in after and before[p] == after[p]}
    assert kept == {p for p in before if "departure_date=2026-03-03" in p}


def test_an_empty_newer_search_replaces_and_an_older_one_does_not_return(spark, scratch):
    none = stored_offers(spark, [("x", "[]")])
    landing.ingest_responses(none, _files(spark, FIRST), scratch)
    landing.ingest_responses(none, _files(spark, [("d2", 3, "2026-03-03", 5, "[]")]), scratch)
    merged = landing.ingest_responses(none, _files(spark, [("d0", 3, "2026-03-03", 4, '[{"id":"4"}]')]), scratch)
    assert {r.search_id for r in merged.collect()} == {"a1", "b1", "c1"}


def test_the_first_stream_batch_is_landed_while_the_table_is_made(spark, scratch, monkeypatch):
    stored_offers(spark, [("x", '[{"id":"1"}]')]).write.parquet(f"{scratch}/flight_offers.parquet")
    _files(spark, FIRST).coalesce(1).write.parquet(f"{scratch}/offer_responses.parquet")
    rewrites, replace = [], MergedTable.replace
    monkeypatch.setattr(MergedTable, "replace", lambda *a: rewrites.append(1) or replace(*a))
    merged = streams.stream_ingest_responses(spark, scratch, out_dir=f"{scratch}/job")
    assert _offers(merged) == [("a1", 0), ("a1", 1), ("b1", 0), ("c1", 0), ("d1", 0), ("x", 0)]
    assert not rewrites


@pytest.mark.parametrize("staged", [False, True])
def test_a_stopped_merge_loses_nothing(spark, scratch, monkeypatch, staged):
    none = stored_offers(spark, [("x", "[]")])
    landing.ingest_responses(none, _files(spark, FIRST), scratch)
    table = landing.offer_table(scratch, none.schema)
    rows = landing.landed_rows(landing.read_for(_files(spark, [("b2", 2, "2026-03-02", 3, '[{"id":"5"}]')]), none.schema), none.schema)
    note = MergedTable._note

    def stop(*arguments):
        if staged:
            note(*arguments)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(MergedTable, "_note", stop)
        landing.land_rows(table, rows)
    if staged:
        # Made up for the test: a date's folder is gone, as when replacing it stops half-way.
        os.rename(f"{scratch}/rows/departure_date=2026-03-02", f"{scratch}/gone")
        assert ("b2", 0) in _offers(table.read(spark).where("offer_pos is not null"))
    landing.land_rows(table, rows)
    assert _offers(table.read(spark).where("offer_pos is not null")) == [("a1", 0), ("a1", 1), ("b2", 0), ("c1", 0), ("d1", 0)]


def test_latest_searches_keep_one_row_per_request(spark, scratch):
    table = latest_search_table(scratch)
    upsert = latest_search_upserter(table, span=10)

    def batch(*rows):
        return spark.createDataFrame([(r, s, dt.datetime(2026, 1, 1, hour)) for r, s, hour in rows],
                                     "request_id long, search_id string, fetched_at timestamp_ntz")

    upsert(batch((1, "a", 3), (1, "a", 3), (15, "b", 1), (None, "n", 1)), 0)
    before = _rewritten(f"{scratch}/rows")
    for _ in range(2):
        upsert(batch((1, "late", 2), (2, "c", 1), (2, "d", 1)), 1)
    stored = spark.read.parquet(f"{scratch}/rows").where(F.col("request_id").isNotNull())
    assert sorted((r.request_id, r.search_id, len(r.found)) for r in stored.collect()) == [(1, "a", 2), (2, "d", 2), (15, "b", 1)]
    after = _rewritten(f"{scratch}/rows")
    assert {p for p in before if before[p] == after.get(p)} == {p for p in before if "id_range=1" in p}


def test_files_are_parsed_once(spark, monkeypatch):
    layout, calls, classify = stored_offers(spark, [("x", "[]")]).schema, [], responses.classify
    monkeypatch.setattr(responses, "classify", lambda *a: calls.append(1) or classify(*a))
    read = landing.read_for(_files(spark, FIRST), layout)
    assert landing.landed_rows(read, layout).count() == 5 and responses.rejects_of(read).count() == 0
    assert len(calls) == 1
