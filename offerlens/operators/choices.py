"""Choosing among the offers of one search."""

from pyspark.sql import Column, DataFrame, Window, functions as F

from offerlens.functions import amount
from offerlens.operators.summary import summarize_offers_by_search

# Whole days, hours and minutes, such as P1DT2H5M; at least one of them.
_DURATION = r"^P(?=\d|T\d)(?:(\d+)D)?(?:T(?=\d)(?:(\d+)H)?(?:(\d+)M)?)?$"


def duration_minutes(text: Column) -> Column:
    """Minutes of a duration such as ``PT3H`` or ``P1DT2H5M``; null for any other text."""
    parts = [F.coalesce(F.regexp_extract(text, _DURATION, i).try_cast("bigint"), F.lit(0)) for i in (1, 2, 3)]
    return F.when(text.rlike(_DURATION), parts[0] * 1440 + parts[1] * 60 + parts[2])


def travel_minutes(itineraries: str = "itineraries") -> Column:
    """Travel time of all itineraries; null if one has no readable duration."""
    return F.aggregate(F.transform(itineraries, lambda i: duration_minutes(i["duration"])),
                       F.lit(0).cast("bigint"), lambda total, minutes: total + minutes)


def best_offers(offers: DataFrame) -> DataFrame:
    """The offers of each search that no other one beats on price, stops and travel time.

    One offer beats another if it is no higher in amount, stops and minutes, and lower in at
    least one of them. Only offers in one currency and with equally many itineraries compare.
    Offers without a numeric amount, a currency or a readable travel time take no part; equal
    ones all stay.

    Each number of stops first keeps its own best pairs of amount and minutes, by one running
    minimum; these few are then compared across stops. A search's offers meet once.
    """
    rows = summarize_offers_by_search(
        offers, currency=F.col("price.currency"), amount=amount(), minutes=travel_minutes(),
        trips=F.size("itineraries")).where("amount is not null and currency is not null and minutes is not null")
    among = ["search_id", "currency", "trips"]
    cheaper = Window.partitionBy(*among, "stops").orderBy("amount").rowsBetween(Window.unboundedPreceding, -1)
    fastest = (rows.groupBy(*among, "stops", "amount").agg(F.min("minutes").alias("minutes"))
               .withColumn("_before", F.min("minutes").over(cheaper))
               .where("_before is null or minutes < _before").drop("_before"))
    all_of_them = F.collect_list(F.struct("stops", "amount", "minutes")).over(Window.partitionBy(*among))
    beaten = F.exists("_others", lambda o: (o["stops"] < F.col("stops")) & (o["amount"] <= F.col("amount"))
                      & (o["minutes"] <= F.col("minutes")))
    best = fastest.withColumn("_others", all_of_them).where(~beaten).drop("_others")
    return rows.join(best, [*among, "stops", "amount", "minutes"], "left_semi").select(
        "search_id", "offer_pos", "offer_id", "currency", F.col("amount").cast("decimal(18,2)").alias("amount"), "stops", "minutes")
