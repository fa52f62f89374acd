"""Search-level reports on made-up stored searches."""

import datetime as dt

from pyspark.sql import functions as F

from offerlens.operators import search
from offerlens.storage import checkpoint_root, materialize, run_folder
from tests.edge_data import EDGE_RESPONSE, stored_offers

ONE = ('[{"id":"1","price":{"grandTotal":"%s","currency":"%s"},"itineraries":[{"segments":'
       '[{"departure":{"at":"2024-03-01T10:00:00"},"arrival":{"at":"2024-03-01T11:00:00"}}]}]}]')


def _searches(spark, rows):
    """Made-up searches: (search_id, request_id, fetched_at, body)."""
    parts = []
    for sid, rid, at, body in rows:
        df = stored_offers(spark, [(sid, body)])
        parts.append(df.withColumn("request_id", F.lit(rid).cast("bigint"))
                     .withColumn("fetched_at", F.lit(at).cast("timestamp_ntz")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def test_price_change_follows_fetch_order(spark):
    t = dt.datetime(2024, 2, 1)
    offers = _searches(spark, [
        ("b", 7, t + dt.timedelta(hours=2), ONE % ("90.00", "EUR")),
        ("a", 7, t, EDGE_RESPONSE),
        ("c", 7, t + dt.timedelta(hours=3), ONE % ("80.00", "USD")),
        ("d", None, t, ONE % ("5.00", "EUR")),
    ])
    rows = {r.search_id: r for r in search.price_change_between_fetches(offers).collect()}
    assert set(rows) == {"b", "c"}
    assert rows["b"].previous_search_id == "a"
    assert float(rows["b"].previous_min_eur) == 99.0 and float(rows["b"].change) == -9.0
    assert rows["c"].min_eur is None and rows["c"].change is None


def test_refresh_candidates_use_newest_search_before_as_of(spark):
    t = dt.datetime(2024, 2, 20, 12, 0, 0)
    offers = _searches(spark, [
        ("old", 1, t - dt.timedelta(hours=30), ONE % ("1.00", "EUR")),
        ("new", 2, t - dt.timedelta(hours=6), ONE % ("1.00", "EUR")),
        ("future", 3, t + dt.timedelta(hours=1), ONE % ("1.00", "EUR")),
    ])
    stale = search.refresh_candidates(offers.where("search_id = 'old'"), t).collect()
    assert [(r.search_id, r.age_hours) for r in stale] == [("old", 30.0)]
    assert search.refresh_candidates(offers, t).count() == 0
    assert search.refresh_candidates(offers, t, max_age_hours=5).collect()[0].search_id == "new"


def test_every_request_for_a_popular_trip_gets_the_newest_page(spark):
    t = dt.datetime(2024, 2, 20)
    offers = _searches(spark, [("old", 1, t, EDGE_RESPONSE), ("new", 2, t + dt.timedelta(hours=1), ONE % ("9.00", "EUR"))])
    asked = spark.range(3000).selectExpr("id AS request_id", "if(id = 0, 'CCC', 'AAA') AS origin", "'BBB' AS destination",
                                         "DATE'2024-03-01' AS departure_date", "1 AS adults")
    rows = search.answer_requests(asked, offers.union(offers)).collect()
    assert len(rows) == 2999 == len({r.request_id for r in rows})
    assert {(r.row_pos, r.search_id, r.offer_id, r.price) for r in rows} == {(0, "new", "1", "9.00EUR")}


def test_run_folders_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    first, second = run_folder(spark, "job"), run_folder(spark, "job")
    assert first.startswith(root) and first != second
    df = materialize(spark.range(5))
    assert df.count() == 5
