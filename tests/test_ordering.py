"""Sorting, toggling and paging summaries per search."""

import json

import pytest
from pyspark.sql import functions as F

from offerlens.functions import amount
from offerlens.operators import ordering, summary
from tests.edge_data import EDGE_RESPONSE, stored_offers


@pytest.fixture()
def six(spark):
    offers = stored_offers(spark, [("s1", EDGE_RESPONSE)])
    return summary.summarize_offers(offers, currency=F.col("price.currency"),
                                    amount=amount("price"))


def _order(df):
    return [r.offer_id for r in df.orderBy("row_pos").collect()]


def test_text_sort_of_prices(six):
    assert _order(ordering.sort_results(six, "price")) == ["2", "4", "3", "5", "1", "6"]


def test_second_click_turns_descending(six):
    first = ordering.sort_results(six, "price")
    again = ordering.toggle_sort(first.drop("offer_pos").withColumnRenamed("row_pos", "offer_pos")
                                 .withColumn("offer_id", F.col("offer_id")), "price")
    assert _order(again) == ["6", "1", "5", "3", "4", "2"]
    assert {r.direction for r in again.collect()} == {"desc"}


def test_carrier_sort_ignores_case_and_reads_null_as_a_word(six):
    assert _order(ordering.toggle_sort(six, "carrier")) == ["3", "5", "6", "4", "2", "1"]


def test_stops_already_ascending_so_first_click_is_descending(six):
    toggled = ordering.toggle_sort(six, "stops")
    assert _order(toggled) == ["2", "3", "4", "5", "6", "1"]
    assert {r.direction for r in toggled.collect()} == {"desc"}


def test_stable_resort_uses_earlier_sort_for_ties(six):
    resorted = ordering.stable_resort(six, [("price", True), ("stops", True)])
    assert _order(resorted) == ["1", "2", "4", "3", "5", "6"]


def test_typed_price_sort_by_currency_then_amount_nulls_last(six):
    assert _order(ordering.sort_results_typed(six, "price")) == ["1", "4", "3", "2", "5", "6"]
    assert _order(ordering.sort_results_typed(six, "price", ascending=False)) == \
        ["5", "2", "3", "4", "1", "6"]
    assert _order(ordering.sort_results_typed(six, "carrier"))[-1] == "4"


@pytest.mark.parametrize("rows,pages,last", [(9, 1, 9), (10, 1, 10), (11, 2, 1), (45, 5, 5)])
def test_page_sizes(spark, rows, pages, last):
    df = spark.range(rows).select(F.lit("s").alias("search_id"),
                                  F.col("id").cast("int").alias("offer_pos"))
    counted = ordering.page_count(df).collect()[0]
    assert (counted.rows, counted.pages, counted.last_page_rows) == (rows, pages, last)
    seen = []
    for page in range(1, pages + 2):
        seen += [r.row_pos for r in ordering.page_slice(df, page).collect()]
    assert sorted(seen) == list(range(rows))


def test_no_rows_no_page_count(spark):
    df = spark.range(0).select(F.lit("s").alias("search_id"), F.col("id").alias("offer_pos"))
    assert ordering.page_count(df).count() == 0


@pytest.mark.parametrize("page,size", [(0, 10), (1, 0), (-1, 10)])
def test_bad_pages_are_rejected(six, page, size):
    with pytest.raises(ValueError):
        ordering.page_slice(six, page, size)


def test_bad_column_is_rejected(six):
    with pytest.raises(ValueError):
        ordering.sort_results(six, "duration")


def test_first_page_is_top_k(spark):
    df = spark.range(75).select((F.col("id") % 3).cast("string").alias("search_id"),
                                F.col("id").cast("int").alias("offer_pos"),
                                (100 - F.col("id")).cast("string").alias("price"))
    top = ordering.first_page(df, "price")
    assert top.count() == 30
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_search_rejects_page_below_one(spark):
    from offerlens.operators import search
    from tests.edge_data import EDGE_RESPONSE, stored_offers
    offers = stored_offers(spark, [("s1", EDGE_RESPONSE)])
    with pytest.raises(ValueError):
        search.search_flights(offers, "AAA", "BBB", "2024-03-01", 1, page=0)
    page = search.search_flights(offers, "AAA", "BBB", "2024-03-01", 1, sort_by="price")
    assert [r.offer_id for r in page.orderBy("row_pos").collect()] == ["2", "4", "3", "5", "1", "6"]
    assert search.search_flights(offers, "AAA", "BBB", "2024-03-01", 1, page=2).count() == 0
    assert search.search_flights(offers, "aaa", "BBB", "2024-03-01", 1).count() == 0
