"""The short list of a search, on offers made up for the test."""

import pytest
from pyspark.sql import functions as F

from offerlens.operators.choices import best_offers, duration_minutes

LAYOUT = ("search_id string, offer_pos int, id string, price struct<currency:string,grandTotal:string>, "
          "itineraries array<struct<duration:string,segments:array<struct<departure:struct<at:string>,"
          "arrival:struct<at:string>,operating:struct<carrierCode:string>>>>>")


def _offer(pos, amount, stops, *durations, currency="EUR"):
    leg = (("2026-01-01T10:00:00",), ("2026-01-01T11:00:00",), ("ZZ",))
    legs = [[leg] * (stops + 2 - len(durations)), *[[leg]] * (len(durations) - 1)]
    return ("s", pos, str(pos), (currency, amount), list(zip(durations, legs)))


def test_only_unbeaten_offers_stay(spark):
    rows = [
        _offer(0, "100.00", 1, "PT5H"), _offer(1, "100.00", 1, "PT5H"),  # equal: both stay
        _offer(2, "100.00", 1, "PT5H1M"), _offer(3, "99.00", 2, "PT5H"), _offer(4, "120.00", 0, "P1DT1M"),
        _offer(5, "9.00", 3, "soon"), _offer(6, None, 0, "PT1H"), _offer(7, "500.00", 1, "PT9H", "PT9H"),
        _offer(8, "900.00", 4, "PT30H", currency="USD"), _offer(9, "1000.00", 1, "PT4H"), _offer(10, "1000.00", 2, "PT4H"),
    ]
    found = best_offers(spark.createDataFrame(rows, LAYOUT)).collect()
    assert sorted(r.offer_pos for r in found) == [0, 1, 3, 4, 7, 8, 9]


def test_durations(spark):
    texts = {"P1DT2H5M": 1565, "PT3H": 180, "PT45M": 45, "P2D": 2880, "P": None, "PT": None, "P1DT": None, "3H": None, "PT1S": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", duration_minutes(F.col("t")).alias("m"))
    assert {r.t: r.m for r in rows.collect()} == texts
