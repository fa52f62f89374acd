"""Response files, result exports and landing, on small made-up files."""

import json
import os

import pytest
from pyspark.sql import functions as F

from offerlens.operators import landing
from offerlens.sources import responses
from tests.edge_data import EDGE_RESPONSE, FETCHED, response_files, stored_offers
from tests.oracle import data_dir

# Made-up landing folder: one behaviour per file.
FILES = [
    ("ok", EDGE_RESPONSE),
    ("empty", "[]"),
    ("truncated", '[{"id":"1"},{"id":'),
    ("object", '{"id":"9"}'),
    ("drift", '[{"id":"1","price":"oops"},{"id":2}]'),
    ("zero", ""),
    ("notes", '{"id":"x"}', "landing/origin=AAA/destination=BBB/departure_date=2024-03-01/adults=1/notes.txt"),
    ("partial", '[{"id":"1"}]', "landing/origin=AAA/destination=BBB/departure_date=2024-03-01/adults=1/partial.json.tmp"),
]


def test_reader_keeps_positions_and_request(spark):
    parsed = responses.parse_responses(response_files(spark, FILES))
    per_file = {}
    for r in parsed.collect():
        per_file.setdefault(r.search_id, []).append(r)
    assert sorted(per_file) == ["drift", "object", "ok"]
    assert [r.offer_pos for r in sorted(per_file["ok"], key=lambda r: r.offer_pos)] == list(range(10))
    assert [(r.id, r.price) for r in sorted(per_file["drift"], key=lambda r: r.offer_pos)] == \
        [("1", None), ("2", None)]
    first = per_file["object"][0]
    assert (first.id, first.offer_pos, first.origin, first.destination, first.adults) == \
        ("9", 0, "AAA", "BBB", 1)
    assert str(first.departure_date) == "2024-03-01"


def test_rejects_only_unparseable_json_files(spark):
    rejected = responses.rejected_responses(response_files(spark, FILES)).collect()
    assert [(r.search_id, r.body_chars) for r in rejected] == [("truncated", 18)]


def test_file_health_adds_up(spark):
    health = responses.response_file_health(response_files(spark, FILES)).collect()[0]
    assert (health.files, health.ignored, health.rejected) == (8, 2, 1)
    assert (health.empty, health.with_offers, health.offers) == (2, 3, 13)


def _walk(value, path, found):
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    if isinstance(value, dict):
        items = [(f"{path}.{k}" if path else k, v) for k, v in value.items()]
    elif isinstance(value, list):
        items = [(f"{path}[]", v) for v in value]
    else:
        return
    for p, v in items:
        found.add((p, kinds.get(type(v), "number")))
        _walk(v, p, found)


def test_structure_discovery_matches_a_plain_walk(spark):
    tables_dir = data_dir("odd")
    files = spark.read.parquet(f"{tables_dir}/offer_responses.parquet")
    counts = {}
    for r in files.collect():
        if not r.path.endswith(".json") or not r.body:
            continue
        try:
            doc = json.loads(r.body)
        except ValueError:
            continue
        for offer in doc if isinstance(doc, list) else [doc]:
            found = set()
            _walk(offer, "", found)
            for key in found:
                counts[key] = counts.get(key, 0) + 1
    got = {(r.path, r.kind): r.offers for r in responses.infer_responses(files).collect()}
    assert got == counts
    assert ("itineraries[].segments[].departure.at", "string") in got


def test_landing_replaces_older_searches_and_is_idempotent(spark, scratch):
    stored = stored_offers(spark, [("old", EDGE_RESPONSE), ("other", '[{"id":"1"}]')])
    stored = stored.withColumn("fetched_at", F.lit(FETCHED.replace(day=1)).cast("timestamp_ntz"))
    stored = stored.withColumn("request_id", F.when(F.col("search_id") == "other", F.lit(None))
                               .otherwise(F.lit(7)).cast("bigint"))
    files = response_files(spark, [("new", "[]")])
    merged = landing.merge_offers(stored, files)
    assert {r.search_id for r in merged.collect()} == {"other"}
    once = landing.ingest_responses(stored, files, os.path.join(scratch, "v1"))
    twice = landing.ingest_responses(once, files, os.path.join(scratch, "v2"))
    def key(df):
        return sorted((r.search_id, r.offer_pos) for r in df.collect())
    assert key(once) == key(twice) == [("other", 0)]


def _land(folder, items):
    base = os.path.join(folder, "origin=AAA", "destination=BBB", "departure_date=2024-03-01",
                        "adults=1")
    os.makedirs(base, exist_ok=True)
    for name, body in items:
        with open(os.path.join(base, name), "w") as f:
            f.write(body)


def test_landing_folder_reader_matches_table_rows(spark, scratch):
    folder = os.path.join(scratch, "landing")
    _land(folder, [(f"{sid}.json", body) for sid, body, *_ in FILES[:6]] +
          [("notes.txt", '{"id":"x"}'), ("partial.json.tmp", '[{"id":"1"}]')])
    files = responses.read_landing_folder(spark, folder)
    got = sorted(((r.search_id, r.offer_pos, r.id, r.origin, r.adults)
                  for r in responses.parse_responses(files).collect()), key=repr)
    want = sorted(((r.search_id, r.offer_pos, r.id, r.origin, r.adults)
                   for r in responses.parse_responses(response_files(spark, FILES)).collect()),
                  key=repr)
    assert got == want
    assert [r.search_id for r in responses.rejected_responses(files).collect()] == ["truncated"]


def test_landing_folder_stream_lands_every_file_once(spark, scratch):
    from offerlens.streaming.sinks import BatchLog, run_until_caught_up
    from offerlens.streaming.jobs import QUARANTINE
    folder = os.path.join(scratch, "landing")
    _land(folder, [("a.json", EDGE_RESPONSE), ("bad.json", "[{")])
    log = BatchLog(os.path.join(scratch, "quarantine"), QUARANTINE)
    parsed = BatchLog(os.path.join(scratch, "offers"), responses.parse_responses(
        response_files(spark, FILES[:1])).schema)

    def land(files, batch_id):
        log.write(responses.rejected_responses(files), batch_id)
        parsed.write(responses.parse_responses(files), batch_id)

    ckpt = os.path.join(scratch, "ckpt")
    run_until_caught_up(responses.stream_landing_folder(spark, folder, 1), land, ckpt)
    _land(folder, [("b.json", '{"id":"9"}')])
    run_until_caught_up(responses.stream_landing_folder(spark, folder, 1), land, ckpt)
    offers = parsed.read(spark)
    assert offers.count() == 11 and offers.select("search_id").distinct().count() == 2
    assert [r.search_id for r in log.read(spark).collect()] == ["bad"]


FILE = "landing/origin=AAA/destination=BBB/departure_date=2026-01-05/adults=1/s1.json"


def _response(spark, body):
    return spark.createDataFrame([("s1", 1, None, FILE, body)],
                                 "search_id string, request_id long, received_at timestamp_ntz, path string, body string")


def test_every_array_element_is_a_row(spark):
    body = ('[1, {"id": "2", "price": {"grandTotal": 99.50, "currency": true}}, null, {"id": 1e2},'
            ' {"id": true}, {"id": {"a": 1}}]')
    rows = responses.parse_responses(_response(spark, body)).orderBy("offer_pos").collect()
    assert [r["id"] for r in rows] == [None, "2", None, "1e2", None, None]
    assert rows[1]["price"]["grandTotal"] == "99.50" and rows[1]["price"]["currency"] is None


@pytest.mark.parametrize("body", ['[{"id":"1"}] x', '{"id":"1"}{"id":"2"}', "[{'id':'1'}]", "NaN", "[NaN]", " "])
def test_bodies_that_are_not_one_json_value_are_rejected(spark, body):
    assert responses.rejected_responses(_response(spark, body)).count() == 1
    assert responses.parse_responses(_response(spark, body)).isEmpty()


def test_files_reach_python_in_small_batches(spark, capsys):
    responses.infer_responses(response_files(spark, FILES)).explain()
    plan = capsys.readouterr().out
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan
