"""Fares, alerts and self-made connections, on made-up offers with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from offerlens import schema
from offerlens.operators import stats

DAY = dt.date(2026, 3, 10)


def offer(search_id, route, price, fetched, leaves="2026-03-10T08:00:00", arrives="2026-03-10T10:00:00",
          day=DAY, pos=0, currency="EUR", adults=1):
    leg = {"departure": {"at": leaves}, "arrival": {"at": arrives}, "operating": {"carrierCode": "XA"}}
    return (search_id, 1, dt.datetime(2026, 3, fetched, 12), *route.split("-"), day, adults, pos, str(pos),
            {"grandTotal": price, "currency": currency}, [{"segments": [leg]}])


def offers(spark, *rows):
    return spark.createDataFrame(list(rows), schema.STORED_OFFER)


CUTOFF = "2026-05-01 00:00:00"


def test_route_reports_on_offers_worked_out_by_hand(spark):
    rows = [offer("a", "AAA-BBB", "50.00", 1), offer("a", "AAA-BBB", "70.00", 1, pos=1), offer("b", "AAA-BBB", "30.00", 2),
            offer("b", "AAA-BBB", "1.00", 2, pos=1, currency="USD"), offer("b", "AAA-BBB", "n/a", 2, pos=2)]
    stored = offers(spark, *rows, rows[0])
    euros, = stats.route_price_stats(stats.priced_summaries(stored)).where("currency = 'EUR'").collect()
    assert tuple(euros) == ("AAA", "BBB", "EUR", 3, 2, Decimal("30.00"), Decimal("70.00"), 50.0)
    carrier, = stats.cheapest_per_carrier_route(stats.priced_summaries(stored, "carrier")).where("currency = 'EUR'").collect()
    assert tuple(carrier) == ("AAA", "BBB", "XA", "EUR", 3, Decimal("30.00"), "b", 0)
