"""Summaries of hand-built offers, and the agreement of both summary paths."""

from pyspark.sql import functions as F

from offerlens.operators import flatten, summary
from tests.edge_data import EDGE_RESPONSE, EDGE_SUMMARY, stored_offers

COLS = ["offer_id", "departure", "arrival", "carrier", "stops", "price"]


def _rows(df):
    return sorted(tuple(r) for r in df.select(*COLS).collect())


def test_edge_offers_summary(spark):
    offers = stored_offers(spark, [("s1", EDGE_RESPONSE)])
    assert _rows(summary.summarize_offers(offers)) == sorted(EDGE_SUMMARY)


def test_copies_count_once(spark):
    offers = stored_offers(spark, [("s1", EDGE_RESPONSE)])
    doubled = offers.unionByName(offers)
    assert _rows(summary.summarize_offers(doubled)) == sorted(EDGE_SUMMARY)
    assert _rows(summary.summarize_segments(doubled)) == sorted(EDGE_SUMMARY)


def test_flat_path_equals_nested_path_with_unique_ids(spark):
    offers = stored_offers(spark, [("s1", EDGE_RESPONSE)])
    assert _rows(summary.summarize_segments(offers)) == _rows(summary.summarize_offers(offers))


def test_flat_operators_compose_to_the_same_summary(spark):
    offers = stored_offers(spark, [("s1", EDGE_RESPONSE)])
    flat = summary.attach_prices(summary.aggregate_segments(flatten.segment_table(offers)),
                                 flatten.offer_prices(offers))
    assert _rows(flat) == _rows(summary.summarize_offers(offers))


def test_duplicate_ids_pool_on_the_flat_path(spark):
    # Offers 1 and 2 of the edge response, both carrying the id "1".
    twin = EDGE_RESPONSE.replace('"id":"2"', '"id":"1"')
    offers = stored_offers(spark, [("s1", twin)]).where(F.col("offer_pos") < 2)
    flat = _rows(summary.summarize_segments(offers))
    assert flat == [("1", "2024-03-01T06:00:00", "2024-03-01T11:15:00", "XB", 2, "1000.00EUR"),
                    ("1", "2024-03-01T06:00:00", "2024-03-01T11:15:00", "XB", 2, "99.00EUR")]
    nested = _rows(summary.summarize_offers(offers))
    assert nested == sorted([EDGE_SUMMARY[0], ("1",) + EDGE_SUMMARY[1][1:]])
    kept = summary.keep_first_offers(offers)
    assert _rows(summary.summarize_offers(kept)) == [EDGE_SUMMARY[0]]
    assert _rows(summary.summarize_segments(kept)) == [EDGE_SUMMARY[0]]


def test_dedupe_keeps_one_null_id_per_search(spark):
    body = '[{"id":null},{"id":"a"},{"id":null},{"id":"a"},{"id":"A"}]'
    offers = stored_offers(spark, [("s1", body)])
    kept = sorted((r.offer_pos, r.offer_id) for r in summary.dedupe_offers(offers).collect())
    assert kept == [(0, None), (1, "a"), (4, "A")]
    dup = summary.duplicate_offer_ids(offers).collect()
    assert [(r.offer_id, r.offers, r.first_pos, r.last_pos) for r in dup] == [("a", 2, 1, 3)]


def test_segment_and_itinerary_tables(spark):
    offers = stored_offers(spark, [("s1", EDGE_RESPONSE)])
    its = {(r.offer_id, r.itinerary_pos): r.segment_count
           for r in flatten.itinerary_table(offers).collect()}
    assert its[("6", 0)] is None and its[("6", 1)] == 2 and its[("8", 0)] == 0
    assert ("7", 0) not in its and ("9", 0) not in its
    segs = flatten.segment_table(offers).where("offer_id = '6' AND segment_pos = 1").collect()
    assert [(s.carrier, s.departure, s.arrival) for s in segs] == [(None, None, None)]
    assert flatten.segment_table(offers).where(F.col("offer_id").isNull()).count() == 1


def test_quality_report_counts_defects(spark):
    offers = stored_offers(spark, [("s1", EDGE_RESPONSE)])
    report = summary.offer_quality_report(offers.unionByName(offers.limit(2))).collect()[0]
    assert (report.rows, report.offers, report.repeated_rows) == (12, 10, 2)
    assert (report.null_ids, report.repeated_ids, report.no_segments) == (1, 0, 3)
    assert (report.null_prices, report.null_carriers, report.summarised) == (1, 1, 6)


def test_results_do_not_depend_on_partitioning(spark):
    from offerlens.operators import ordering
    from tests.oracle import data_dir
    from offerlens.sources import tables
    offers = tables.stored_offers(spark, data_dir("odd"))

    def run():
        rows = ordering.sort_results(summary.summarize_offers(offers), "carrier")
        return sorted(tuple(r) for r in rows.collect())

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = run()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = run()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many and len(one) > 0


def test_searches_stay_spread_over_tasks(spark):
    offers = stored_offers(spark, [(f"s{i}", EDGE_RESPONSE) for i in range(40)])
    rows = summary.summarize_offers_by_search(offers).select("search_id", F.spark_partition_id().alias("task")).distinct().collect()
    assert len(rows) == 40 and len({r.task for r in rows}) > 1


def test_more_offers_are_sorted_by_more_tasks(spark, monkeypatch):
    offers = stored_offers(spark, [(f"s{i}", EDGE_RESPONSE) for i in range(40)])
    monkeypatch.setattr(summary, "OFFERS_PER_TASK", 10, raising=False)
    assert summary.summarize_offers_by_search(offers).rdd.getNumPartitions() == -(-offers.count() // 10) > 8
