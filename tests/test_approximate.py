"""Approximate reports stay within their stated error of the exact answer."""

import bisect
import math

import pytest
from pyspark.sql import functions as F

from offerlens.plans import requests, routes
from offerlens.operators import sketches, stats
from offerlens.operators.requests import valid_requests
from offerlens.sources import tables
from tests.oracle import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_sessions_within_five_percent(spark, scale):
    tables_dir = data_dir(scale)
    exact = {(r.origin, r.destination): r.n for r in
             valid_requests(tables.search_requests(spark, tables_dir))
             .groupBy("origin", "destination").agg(F.count_distinct("session_id").alias("n"))
             .collect()}
    got = {(r.origin, r.destination): r.sessions_estimate for r in
           requests.approx_distinct_sessions_per_route(spark, tables_dir).collect()}
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, key


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_price_quantiles_within_one_percent_of_rank(spark, scale):
    tables_dir = data_dir(scale)
    amounts = {}
    priced = stats.priced_summaries(tables.stored_offers(spark, tables_dir))
    for r in priced.select("origin", "destination", "currency", "amount").collect():
        amounts.setdefault((r.origin, r.destination, r.currency), []).append(float(r.amount))
    for r in routes.approx_price_quantiles(spark, tables_dir).collect():
        values = sorted(amounts[(r.origin, r.destination, r.currency)])
        n = len(values)
        assert r.offers == n
        for q, got in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            target = max(1, math.ceil(q * n))
            low = bisect.bisect_left(values, got) + 1
            high = bisect.bisect_right(values, got)
            slack = max(1, 0.01 * n)
            assert low - slack <= target <= high + slack, (r.origin, r.destination, q)


def test_price_sketches_of_days_merge_within_one_percent(spark, scratch):
    priced = stats.priced_summaries(tables.stored_offers(spark, data_dir("sf0.01")), keep=["fetched_at"])
    for _ in range(2):  # storing a day again replaces it
        sketches.store_days(sketches.daily_prices(priced), scratch)
    days = sorted(r[0] for r in spark.read.parquet(scratch).select("day").distinct().collect())
    first, last = days[len(days) // 4], days[-2]
    amounts = {}
    for r in priced.where(F.to_date("fetched_at").between(F.lit(first), F.lit(last))).collect():
        amounts.setdefault((r.origin, r.destination, r.currency), []).append(float(r.amount))
    got = sketches.price_quantiles(sketches.read_days(spark, scratch, first, last)).collect()
    assert {(r.origin, r.destination, r.currency): r.offers for r in got} == {k: len(v) for k, v in amounts.items()}
    for r in got:
        values = sorted(amounts[r.origin, r.destination, r.currency])
        for q, value in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            slack, target = max(1, 0.01 * len(values)), max(1, math.ceil(q * len(values)))
            assert bisect.bisect_left(values, value) + 1 - slack <= target <= bisect.bisect_right(values, value) + slack


def test_session_sketches_count_returning_sessions_once(spark, scratch):
    valid = valid_requests(tables.search_requests(spark, data_dir("sf0.01")))
    sketches.store_days(sketches.daily_sessions(valid), scratch)
    exact = {(r.origin, r.destination): r.n for r in valid.groupBy("origin", "destination")
             .agg(F.count_distinct("session_id").alias("n")).collect()}
    got = {(r.origin, r.destination): r.sessions_estimate
           for r in sketches.distinct_sessions(spark.read.parquet(scratch)).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[key] - n) <= max(1, 0.06 * n) for key, n in exact.items())
