"""Session tables, click reports and the click replay, on made-up clicks."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from offerlens import schema
from offerlens.operators import sessions, summary
from tests.edge_data import EDGE_RESPONSE, stored_offers

T0 = dt.datetime(2026, 2, 1, 9, 0, 0)
ONE_OFFER = ('[{"id":"1","price":{"grandTotal":"5.00","currency":"EUR"},"itineraries":[{"segments":'
             '[{"departure":{"at":"2026-02-01T10:00:00"},"arrival":{"at":"2026-02-01T11:00:00"},'
             '"operating":{"carrierCode":"ZZ"}}]}]}]')


def _summaries(spark):
    return summary.summarize_offers(stored_offers(spark, [("s1", EDGE_RESPONSE), ("s2", ONE_OFFER)]))


def _clicks(spark, rows):
    """Made-up clicks: (action_id, session_id, minute, action, column_index, search_id)."""
    data = [(a, s, T0 + dt.timedelta(minutes=m), act, c, sid) for a, s, m, act, c, sid in rows]
    return spark.createDataFrame(data, schema.VIEW_ACTION)


def test_append_keeps_duplicates_and_empty_batches(spark):
    clicks = _clicks(spark, [
        (10, 1, 0, "search", None, "s1"),
        (11, 1, 1, "search", None, "missing"),
        (12, 1, 2, "search", None, "s2"),
        (12, 1, 2, "search", None, "s2"),
        (13, 1, 3, "search", None, "s1"),
        (14, 1, 4, "next", None, None),
        (20, 2, 0, "sort", 3, None),
    ])
    table = sessions.append_results(clicks, _summaries(spark)).orderBy("row_pos").collect()
    assert [(r.row_pos, r.batch_pos, r.search_id, r.offer_pos) for r in table] == (
        [(i, 0, "s1", i) for i in range(6)] + [(6, 2, "s2", 0)] +
        [(7 + i, 3, "s1", i) for i in range(6)])
    counts = sessions.session_page_counts(clicks, _summaries(spark)).collect()
    assert [(r.session_id, r.searches, r.rows, r.pages) for r in counts] == [(1, 4, 13, 2)]


def test_clicks_on_a_popular_search_are_spread_over_tasks(spark):
    clicks = _clicks(spark, [(i, i, 0, "search", None, "s1" if i % 50 else "s2") for i in range(2000)])
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        spread = sessions.append_results(clicks, _summaries(spark), clicks_per_part=100)
        rows = spread.withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(rows) == 1960 * 6 + 40 == len({(r.session_id, r.row_pos) for r in rows})
    shares = Counter(r.task for r in rows if r.search_id == "s1")
    assert len(shares) >= 5 and max(shares.values()) < 1960 * 6 / 2


def test_column_visibility_flips_per_valid_toggle(spark):
    clicks = _clicks(spark, [
        (1, 1, 0, "toggle", 2, None), (1, 1, 0, "toggle", 2, None),
        (2, 1, 1, "toggle", 4, None), (3, 1, 2, "toggle", 4, None),
        (4, 1, 3, "toggle", 9, None), (5, 1, 4, "toggle", None, None),
        (6, 2, 0, "search", None, "s1"),
    ])
    got = {(r.session_id, r.column_index): (r.visible, r.toggles)
           for r in sessions.column_visibility(clicks).collect()}
    assert len(got) == 10
    assert got[(1, 2)] == (False, 1) and got[(1, 4)] == (True, 2) and got[(2, 0)] == (True, 0)


def test_replay_applies_clicks_in_time_order(spark):
    clicks = _clicks(spark, [
        (1, 1, 0, "search", None, "s1"),
        (2, 1, 1, "sort", 4, None),
        (3, 1, 2, "search", None, "s2"),
        (4, 1, 3, "toggle", 2, None),
        (4, 1, 3, "toggle", 2, None),
        (5, 1, 4, "sort", 7, None),
        (6, 1, 5, "sort", 4, None),
        (7, 1, 6, "next", None, None),
        (8, 2, 0, "sort", 1, None),
    ])
    views = sessions.replay_table_view(clicks, _summaries(spark)).orderBy("row_pos").collect()
    view, (empty,) = [r for r in views if r.session_id == 1], [r for r in views if r.session_id == 2]
    assert (empty.page, empty.pages, empty.row_pos, empty.stops, len(empty.visible_columns)) == (1, 1, None, None, 5)
    ids = [(r.search_id, r.offer_pos) for r in view]
    # Offer ids 2 4 3, then the appended 5.00EUR offer, then 5 1 6 (text order of prices).
    assert ids == [("s1", 1), ("s1", 3), ("s1", 2), ("s2", 0), ("s1", 4), ("s1", 0), ("s1", 5)]
    assert {(r.session_id, r.page, r.pages) for r in view} == {(1, 1, 1)}
    assert all(r.airline_code is None for r in view)
    assert view[0].visible_columns == ["Departure Date", "Arrival Date", "Stops", "Price (EUR)"]
    assert view[0].price_eur == "1000.00EUR" and view[6].price_eur == "null"


def test_funnel_and_sort_stats(spark):
    clicks = _clicks(spark, [
        (1, 1, 0, "search", None, "s1"), (2, 1, 1, "sort", 3, None), (2, 1, 1, "sort", 3, None),
        (3, 2, 0, "prev", None, None), (4, 2, 1, "sort", None, None), (5, 3, 0, "toggle", 1, None),
    ])
    funnel = sessions.session_funnel_daily(clicks).collect()[0]
    assert (funnel.sessions, funnel.searched, funnel.sorted, funnel.paged, funnel.toggled) == \
        (3, 1, 2, 1, 1)
    stats = {r.column_index: (r.sorts, r.sessions) for r in sessions.sort_click_stats(clicks).collect()}
    assert stats == {3: (1, 1), None: (1, 1)}


def test_replay_of_searches_only_shows_the_first_page(spark):
    from offerlens.sources import tables
    from tests.oracle import data_dir
    tables_dir = data_dir("sf0.01")
    searches_only = tables.view_actions(spark, tables_dir).where("action = 'search'")
    summaries = summary.summarize_offers(tables.stored_offers(spark, tables_dir))
    view = {(r.session_id, r.row_pos): (r.search_id, r.offer_pos, r.page)
            for r in sessions.replay_table_view(searches_only, summaries).collect()
            if r.row_pos is not None}
    table = {(r.session_id, r.row_pos): (r.search_id, r.offer_pos, 1)
             for r in sessions.append_results(searches_only, summaries)
             .where("row_pos < 10").collect()}
    assert view == table and len(view) > 100


def test_search_click_without_a_search_counts(spark):
    actions = spark.createDataFrame([(1, 7, None, "search", None, None)], schema.VIEW_ACTION)
    summaries = spark.createDataFrame([], "search_id string, offer_pos int")
    assert [tuple(r) for r in sessions.session_page_counts(actions, summaries).collect()] == [(7, 1, 0, 0)]
