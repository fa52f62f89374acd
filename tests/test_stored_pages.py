"""Pages read from stored positions."""

import pytest

from offerlens.operators import ordering, stored_pages, summary
from offerlens.sources import tables
from tests.oracle import data_dir, spark_rows


@pytest.mark.parametrize("column,ascending", [(None, True), ("price", False)])
def test_stored_pages_equal_sorted_ones(spark, scratch, column, ascending):
    summaries = summary.summarize_offers(tables.stored_offers(spark, data_dir("sf0.01")))
    stored_pages.store_pages(summaries, scratch, column, ascending, row_group_bytes=1 << 14)
    stored = spark.read.parquet(scratch)
    for page in (1, 3, 400):
        wanted = ordering.page_slice(summaries, page, 10, column, ascending)
        got = stored_pages.read_page(spark, scratch, page)
        assert spark_rows(got.select(wanted.columns)) == spark_rows(wanted)
    one = stored_pages.read_page(spark, scratch, 3, search_id=stored.where("row_pos = 25").first()["search_id"])
    rows = one.collect()
    assert {r["row_pos"] for r in rows} >= set(range(20, 26)) and len({r["search_id"] for r in rows}) == 1


def test_a_page_sorts_nothing_and_skips_other_positions(spark, scratch):
    summaries = summary.summarize_offers(tables.stored_offers(spark, data_dir("sf0.01")))
    stored_pages.store_pages(summaries, scratch, row_group_bytes=1 << 14)
    page = stored_pages.read_page(spark, scratch, 4)
    found = len(page.collect())
    plan = page._jdf.queryExecution().executedPlan()
    assert not any(step in plan.toString() for step in ("Exchange", "Sort", "Window"))
    read = plan.collectLeaves().head().metrics().apply("numOutputRows").value()
    assert found <= read < spark.read.parquet(scratch).count() / 2


def test_pages_start_at_one(spark, scratch):
    with pytest.raises(ValueError):
        stored_pages.read_page(spark, scratch, 0)
