"""Search-form validation and request reports on made-up log rows."""

import datetime as dt

from pyspark.sql import functions as F

from offerlens import schema
from offerlens.operators import requests as req
from offerlens.operators.percentiles import exact_median, median_from_counts, nearest_rank

AT = dt.datetime(2026, 3, 1, 12, 0, 0)

# Made-up form entries: (request_id, origin, destination, date text, adults) -> reason.
CASES = [
    (1, " ktu\t", " MEU ", "2026-03-05", None, None),
    (2, "KTU", "meu", " 2026-03-01 ", 9, None),
    (3, "ＫＴＵ", "MEU", "2026-03-05", 1, "origin"),
    (4, "KÉU", "MEU", "2026-03-05", 1, "origin"),
    (5, "Lake Tfjora", "MEU", "2026-03-05", 1, "origin"),
    (6, "KTU", "", "2026-03-05", 1, "destination"),
    (7, "KTU", None, "2026-03-05", 1, "destination"),
    (8, "KTU", "MEU", "2026-02-30", 1, "departure_date"),
    (9, "KTU", "MEU", "05/03/2026", 1, "departure_date"),
    (10, "KTU", "MEU", "2026-02-28", 1, "departure_date"),
    (11, "KTU", "MEU", None, 1, "departure_date"),
    (12, "KTU", "MEU", "2026-03-05", 0, "adults"),
    (13, "KTU", "MEU", "2026-03-05", 10, "adults"),
    (14, "KT", "ME", "bad", 0, "origin"),
    (15, "KTU\n", "MEU", "2026-03-05", 1, "origin"),
]


def _log(spark):
    rows = [(rid, 100 + rid % 3, AT, o, d, day, a) for rid, o, d, day, a, _ in CASES]
    log = spark.createDataFrame(rows, schema.SEARCH_REQUEST)
    return log.unionByName(log.where("request_id IN (1, 8)"))


def test_invalid_requests_are_set_apart(spark, scratch):
    everything = req.quarantine_requests(_log(spark), scratch)
    assert everything.columns == req.validate_requests(_log(spark)).columns and everything.count() == len(CASES)
    apart = spark.read.parquet(f"{scratch}/valid=false").collect()
    assert {r.request_id: r.reason for r in apart} == {c[0]: c[5] for c in CASES if c[5]}


def test_reasons_follow_the_check_order(spark):
    checked = {r.request_id: r for r in req.validate_requests(_log(spark)).collect()}
    assert len(checked) == len(CASES)
    for rid, _, _, _, _, reason in CASES:
        assert checked[rid].reason == reason, rid
        assert checked[rid].valid == (reason is None)
    first = checked[1]
    assert (first.origin, first.destination, first.adults) == ("KTU", "MEU", 1)
    assert checked[2].departure_date == dt.date(2026, 3, 1)
    assert checked[8].departure_date is None and checked[3].origin == "ＫＴＵ"


def test_lead_time_buckets_always_six(spark):
    hist = {r.bucket: r.requests for r in req.lead_time_histogram(req.valid_requests(_log(spark))).collect()}
    assert hist == {"0-6": 2, "7-13": 0, "14-29": 0, "30-59": 0, "60-119": 0, "120+": 0}


def test_repeat_within_the_hour(spark):
    base = [(1, 5, AT, "KTU", "MEU", "2026-04-01", 1),
            (2, 5, AT + dt.timedelta(minutes=59, seconds=59), "ktu", "MEU", "2026-04-01", None),
            (3, 5, AT + dt.timedelta(hours=3), "KTU", "MEU", "2026-04-01", 1),
            (4, 6, AT + dt.timedelta(minutes=1), "KTU", "MEU", "2026-04-01", 1),
            (5, 5, AT + dt.timedelta(hours=3, seconds=1), "KTU", "MEU", "2026-04-01", 2)]
    log = spark.createDataFrame(base, schema.SEARCH_REQUEST)
    repeats = [(r.request_id, r.previous_request_id, r.gap_seconds)
               for r in req.repeat_searches(req.valid_requests(log)).collect()]
    assert repeats == [(2, 1, 3599.0)]


def test_nearest_rank_and_median(spark):
    values = spark.createDataFrame([("a", float(v)) for v in [5, 1, 4, 2, 3, 3]] +
                                   [("b", 7.0)], "g string, v double")
    ranks = {r.g: (r.n, r.p50, r.p90, r.max) for r in nearest_rank(values, ["g"], "v", [50, 90]).collect()}
    assert ranks == {"a": (6, 3.0, 5.0, 5.0), "b": (1, 7.0, 7.0, 7.0)}
    amounts = values.select("g", F.col("v").cast("decimal(18,2)").alias("v"))
    med = {r.g: float(r.median) for r in exact_median(amounts, ["g"], "v").collect()}
    assert med == {"a": 3.0, "b": 7.0}
    even = amounts.where("NOT (g = 'a' AND v = 3)")
    assert {r.g: float(r.median) for r in exact_median(even, ["g"], "v").collect()}["a"] == 3.0
    assert {r.g: float(r.median) for r in median_from_counts(even, ["g"], "v").collect()}["a"] == 3.0


def test_banded_percentiles_equal_a_full_sort(spark):
    import random
    rng = random.Random(7)
    rows = [("hot", float(rng.randint(0, 10**6))) for _ in range(20000)]
    rows += [("cold", float(v)) for v in (3, 1, 2)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, r.p10, r.p50, r.p90) for r in nearest_rank(df, ["g"], "v", [10, 50, 90], 100).collect()}
    for g in ("hot", "cold"):
        vals = sorted(v for k, v in rows if k == g)
        n = len(vals)
        want = tuple(vals[-(-p * n // 100) - 1] for p in (10, 50, 90))
        assert got[g] == (n,) + want
