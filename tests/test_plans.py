"""Physical plans: pruning, pushdown, exchanges and no Python in the hot path."""

import re

import pytest

from offerlens.operators import landing
from offerlens.plans import offers, requests, routes
from offerlens.sources import tables as sources
from tests.oracle import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables_dir():
    return data_dir("sf0.001")


def test_summary_reads_only_needed_nested_fields(spark, tables_dir):
    plan = _plan(offers.summarize_offers(spark, tables_dir))
    assert "ReadSchema: struct<search_id:string,offer_pos:int,id:string,price:struct<grandTotal" in plan
    assert "numberOfBookableSeats" not in plan and "iataCode" not in plan
    assert "PushedFilters: [IsNotNull(id)]" in plan


def test_summary_has_one_exchange_and_no_python(spark, tables_dir):
    plan = _plan(offers.summarize_offers(spark, tables_dir))
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize("job", [offers.sort_results, offers.toggle_sort, offers.page_slice,
                                 offers.stable_resort, offers.first_page, offers.page_payloads])
def test_per_search_jobs_shuffle_once(spark, tables_dir, job):
    assert _plan(job(spark, tables_dir)).count("Exchange") == 1


def test_route_filter_reaches_the_scan(spark, tables_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = _plan(offers.filter_offers(spark, tables_dir, "AAA", "BBB", "2026-03-01", 1))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PushedFilters: [IsNotNull(origin), IsNotNull(destination)" in plan
    assert "EqualTo(origin,AAA)" in plan and "EqualTo(adults,1)" in plan


def test_top_k_per_group_limits_before_the_exchange(spark, tables_dir):
    plan = _plan(routes.cheapest_offers_per_route_day(spark, tables_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_top_routes_takes_top_k_without_a_global_sort(spark, tables_dir):
    plan = _plan(requests.top_routes(spark, tables_dir))
    assert "TakeOrderedAndProject" in plan


def test_no_broadcast_is_forced(spark, tables_dir):
    for job in (requests.match_requests, requests.answer_requests, offers.summarize_segments):
        logical = job(spark, tables_dir)._jdf.queryExecution().logical().toString()
        assert "broadcast" not in logical.lower()


def _shuffled(spark, df) -> list[str]:
    """The columns that each exchange of a plan carries."""
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = df._jdf.queryExecution().explainString(mode)
    return re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", text)


@pytest.fixture()
def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_reports_shuffle_only_their_columns(spark, tables_dir):
    shuffled = _shuffled(spark, routes.stops_distribution(spark, tables_dir))
    assert any("stops" in columns for columns in shuffled)
    assert not any(name in columns for columns in shuffled for name in ("price", "carrier", "arrival", "offer_id"))


def test_answers_shuffle_summaries_and_not_whole_offers(spark, tables_dir, no_broadcast):
    shuffled = _shuffled(spark, requests.answer_requests(spark, tables_dir))
    assert len(shuffled) > 3 and not any("itineraries" in columns for columns in shuffled)


def test_landing_shuffles_each_offer_once(spark, tables_dir, no_broadcast):
    merged = landing.merge_offers(sources.full_stored_offers(spark, tables_dir), sources.offer_responses(spark, tables_dir))
    # The stored and the new offers share one exchange; matching and copy removal need no other.
    assert sum("itineraries" in columns for columns in _shuffled(spark, merged)) == 1
