"""Route, carrier and price analytics over offer summaries.

All of these group summaries by route (one route may hold a large share of all
offers), so they use aggregates that Spark combines map-side: counts, sums,
min/max, HyperLogLog and quantile sketches. Top-k per group filters on
``row_number`` directly, which lets Spark cut every group to k rows per
partition before the exchange. Exact medians count values first (see
:mod:`offerlens.operators.percentiles`).
"""

from pyspark.sql import DataFrame, Window, functions as F

from offerlens.functions import all_segments, amount, is_local_datetime
from offerlens.operators.percentiles import median_from_counts
from offerlens.operators.requests import LEAD_BUCKETS
from offerlens.operators.summary import summarize_rows, summary_columns

ROUTE = ["origin", "destination"]


def route_summaries(offers: DataFrame, *columns: str) -> DataFrame:
    """The named summary columns of every offer, with the route of its search."""
    return summary_columns(offers, *columns, keep=ROUTE)


def priced_summaries(offers: DataFrame, *columns: str, keep=()) -> DataFrame:
    """Offers with a price label and a numeric amount: route, currency, amount, and the
    named summary columns and offer columns (``keep``)."""
    rows = summarize_rows(offers, [*ROUTE, *keep], currency=F.col("price.currency"), amount=amount("price"))
    return (rows.where(F.col("price").isNotNull() & F.col("amount").isNotNull())
            .select("search_id", "offer_pos", *ROUTE, *keep, "currency", "amount", *columns).distinct())


def route_price_stats(priced: DataFrame) -> DataFrame:
    """Per route and currency: offers, searches, lowest, highest and mean amount."""
    return (priced.groupBy(*ROUTE, "currency")
            .agg(F.count(F.lit(1)).alias("offers"),
                 F.count_distinct("search_id").alias("searches"),
                 F.min("amount").alias("min_amount"),
                 F.max("amount").alias("max_amount"),
                 (F.sum("amount").cast("double") / F.count(F.lit(1))).alias("avg_amount")))


def route_price_median(priced: DataFrame) -> DataFrame:
    """Exact median amount per route and currency (amounts are cents, so a
    route reduces to its distinct amounts before ranking)."""
    return (median_from_counts(priced, [*ROUTE, "currency"], "amount")
            .select(*ROUTE, "currency", F.col("n").alias("offers"),
                    F.col("median").cast("decimal(18,3)").alias("median_amount")))


def approx_price_quantiles(priced: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile amount per route and currency.

    ``percentile_approx`` keeps a bounded quantile sketch per group and merges
    sketches across partitions; rank error is at most 1/accuracy of the count.
    """
    q = F.percentile_approx(F.col("amount").cast("double"), [0.1, 0.5, 0.9], accuracy)
    return (priced.groupBy(*ROUTE, "currency")
            .agg(F.count(F.lit(1)).alias("offers"), q.alias("_q"))
            .select(*ROUTE, "currency", "offers",
                    F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p90")))


def cheapest_offers_per_route_day(priced: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` cheapest offers per route, departure day and currency."""
    w = (Window.partitionBy(*ROUTE, "departure_date", "currency")
         .orderBy("amount", "search_id", "offer_pos"))
    return (priced.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select(*ROUTE, "departure_date", "currency", "rank", "search_id", "offer_pos",
                    "amount", "price"))


def cheapest_per_carrier_route(priced: DataFrame) -> DataFrame:
    """Lowest amount per route, first-leg carrier and currency, with its offer."""
    cheapest = F.min(F.struct("amount", "search_id", "offer_pos"))
    return (priced.where(F.col("carrier").isNotNull())
            .groupBy(*ROUTE, "carrier", "currency")
            .agg(F.count(F.lit(1)).alias("offers"), cheapest.alias("_c"))
            .select(*ROUTE, "carrier", "currency", "offers",
                    F.col("_c.amount").alias("min_amount"),
                    F.col("_c.search_id").alias("search_id"),
                    F.col("_c.offer_pos").alias("offer_pos")))


def carrier_share_per_route(summaries: DataFrame) -> DataFrame:
    """Share of each route's offers per first-leg carrier (null is its own carrier).

    Route totals come from a window over the already aggregated (route, carrier)
    counts, which are small.
    """
    counts = summaries.groupBy(*ROUTE, "carrier").agg(F.count(F.lit(1)).alias("offers"))
    total = F.sum("offers").over(Window.partitionBy(*ROUTE))
    return counts.withColumn("share", F.col("offers") / total)


def nonstop_share_per_route(summaries: DataFrame) -> DataFrame:
    """Offers, non-stop offers and their share per route."""
    return (summaries.groupBy(*ROUTE)
            .agg(F.count(F.lit(1)).alias("offers"),
                 F.count_if(F.col("stops") == 0).alias("nonstop"))
            .withColumn("share", F.col("nonstop") / F.col("offers")))


def stops_distribution(summaries: DataFrame) -> DataFrame:
    """Offers per route and number of stops."""
    return summaries.groupBy(*ROUTE, "stops").agg(F.count(F.lit(1)).alias("offers"))


def departure_hour_profile(summaries: DataFrame) -> DataFrame:
    """Offers per route and local departure hour (the hour as written, no zone)."""
    hour = F.substring("departure", 12, 2).cast("int")
    return (summaries.where(is_local_datetime(F.col("departure")))
            .groupBy(*ROUTE, hour.alias("hour"))
            .agg(F.count(F.lit(1)).alias("offers")))


def carrier_route_counts(summaries: DataFrame) -> DataFrame:
    """Per first-leg carrier: distinct routes, distinct searches and offers."""
    return (summaries.where(F.col("carrier").isNotNull())
            .groupBy("carrier")
            .agg(F.count_distinct(*ROUTE).alias("routes"),
                 F.count_distinct("search_id").alias("searches"),
                 F.count(F.lit(1)).alias("offers")))


def leg_carriers(itineraries="itineraries"):
    """Distinct non-null operating carriers of all legs, sorted by code point."""
    codes = F.transform(all_segments(itineraries), lambda s: s["operating"]["carrierCode"])
    return F.array_sort(F.array_distinct(F.filter(codes, lambda c: c.isNotNull())))


def multi_carrier_offers(offers: DataFrame) -> DataFrame:
    """Summarised offers whose legs are operated by two or more carriers."""
    return (summary_columns(offers, carrier_list=leg_carriers())
            .where(F.size("carrier_list") >= 2)
            .select("search_id", "offer_pos", F.size("carrier_list").alias("carriers"),
                    "carrier_list"))


def route_demand_supply(valid: DataFrame, offers: DataFrame) -> DataFrame:
    """Per route: what users ask for against what is stored.

    requests counts valid requests, answered those whose route, date and
    travellers have at least one stored search, searches and offers the stored
    searches and distinct stored offers. Routes appear if either side has them;
    answered_share is null for routes nobody requested.
    """
    searched = offers.select("origin", "destination", "departure_date", "adults").distinct()
    flagged = (valid.join(searched.withColumn("_stored", F.lit(True)),
                          ["origin", "destination", "departure_date", "adults"], "left"))
    demand = (flagged.groupBy(*ROUTE)
              .agg(F.count(F.lit(1)).alias("requests"),
                   F.count_if(F.coalesce("_stored", F.lit(False))).alias("answered")))
    supply = (offers.select(*ROUTE, "search_id", "offer_pos").distinct()
              .groupBy(*ROUTE)
              .agg(F.count_distinct("search_id").alias("searches"),
                   F.count(F.lit(1)).alias("offers")))
    zero = F.lit(0).cast("bigint")
    return (demand.join(supply, ROUTE, "full")
            .select(*ROUTE,
                    F.coalesce("requests", zero).alias("requests"),
                    F.coalesce("answered", zero).alias("answered"),
                    F.coalesce("searches", zero).alias("searches"),
                    F.coalesce("offers", zero).alias("offers"))
            .withColumn("answered_share",
                        F.when(F.col("requests") > 0, F.col("answered") / F.col("requests"))))


def cheapest_fare_by_lead_time(offers: DataFrame) -> DataFrame:
    """How the cheapest fare of a search depends on how far ahead it was fetched.

    Per search: its lowest numeric amount per currency, and its lead time (days
    from the fetch day to the departure date) in the buckets of the request
    lead-time report. Per bucket and currency: searches, lowest cheapest fare and
    the exact median of the searches' cheapest fares. Searches fetched after the
    departure day are left out.
    """
    lead = F.datediff("departure_date", F.to_date("fetched_at"))
    bucket = None
    for name, low, high in LEAD_BUCKETS:
        test = lead >= low if high is None else lead.between(low, high)
        bucket = F.when(test, name) if bucket is None else bucket.when(test, name)
    cheapest = (priced_summaries(offers, keep=["departure_date", "fetched_at"])
                .groupBy("search_id", "currency", "departure_date", "fetched_at")
                .agg(F.min("amount").alias("cheapest"))
                .withColumn("bucket", bucket)
                .where(F.col("bucket").isNotNull()))
    return (median_from_counts(cheapest, ["bucket", "currency"], "cheapest")
            .select("bucket", "currency", F.col("n").alias("searches"), F.col("min").alias("min_amount"),
                    F.col("median").cast("decimal(18,3)").alias("median_cheapest")))
