"""Offer summaries: one line per nested offer.

Stored rows can repeat exactly (a search landed twice). Every operator here first
reduces a row to the narrow columns it needs, without any shuffle, and only then
removes copies with ``distinct()``: a hash aggregate on the small derived row, so
the exchange carries summaries instead of whole nested offers.
"""

from pyspark.sql import Column, DataFrame, Window, functions as F

from offerlens.functions import (
    all_segments, first_carrier, price_label, segment_count,
)
from offerlens.storage import partition_count

SUMMARY = ["search_id", "offer_id", "offer_pos", "departure", "arrival",
           "carrier", "stops", "price"]

# Stored offers for each task that sorts searches; they take about 400 MB of its memory.
OFFERS_PER_TASK = 500_000


def summarize_offers(offers: DataFrame, keep=(), **extra: Column) -> DataFrame:
    """One summary row per distinct (search_id, offer_pos); see :func:`summarize_rows`."""
    return summarize_rows(offers, keep, **extra).distinct()


def summarize_offers_by_search(offers: DataFrame, keep=(), tasks: int | None = None,
                               **extra: Column) -> DataFrame:
    """Like :func:`summarize_offers`, with the rows clustered by search_id.

    For per-search ordering and paging: the one exchange on search_id serves
    both the copy removal and the per-search windows that follow. ``tasks`` is the number
    of partitions, by default the session's, or more where each would have over
    OFFERS_PER_TASK offers (stored files know how many they hold). It is always given, as
    adaptive execution would else merge partitions by their compressed size, and each is
    sorted in one task's memory.
    """
    tasks = tasks or max(partition_count(offers.sparkSession), -(-offers.count() // OFFERS_PER_TASK))
    return summarize_rows(offers, keep, **extra).repartition(tasks, "search_id").distinct()


def summary_columns(offers: DataFrame, *columns: str, keep=(), **extra: Column) -> DataFrame:
    """Chosen columns of :func:`summarize_offers`, one row per (search_id, offer_pos).

    For reports: only these columns are computed and shuffled to remove copies.
    """
    return (summarize_rows(offers, keep, **extra)
            .select("search_id", "offer_pos", *columns, *keep, *extra).distinct())


def summarize_rows(offers: DataFrame, keep=(), **extra: Column) -> DataFrame:
    """Summary of every offer row as it is (per-row only, no shuffle).

    An offer yields a row only when its id is set and it has at least one segment
    entry. departure and arrival are the smallest and largest leg times as text,
    carrier the operating carrier of the first entry (itinerary, then segment
    order), stops the number of entries minus one (so a round trip of two non-stop
    legs has one stop), price the label ``grandTotal || currency``.

    ``keep`` names offer-row columns to carry along (the route of the search, for
    example) and ``extra`` adds named expressions over the offer row.
    """
    segs = all_segments("itineraries")
    carried = list(keep) + list(extra)
    reduced = (
        offers
        .select("search_id", "offer_pos", F.col("id").alias("offer_id"),
                segs.alias("_segs"), price_label("price").alias("price"), *keep,
                *[c.alias(n) for n, c in extra.items()])
        .where(F.col("offer_id").isNotNull() & (segment_count(F.col("_segs")) > 0))
        .select(
            "search_id", "offer_id", "offer_pos",
            F.array_min(F.transform("_segs", lambda s: s["departure"]["at"])).alias("departure"),
            F.array_max(F.transform("_segs", lambda s: s["arrival"]["at"])).alias("arrival"),
            first_carrier(F.col("_segs")).alias("carrier"),
            (F.size("_segs") - 1).cast("bigint").alias("stops"),
            "price", *carried,
        )
    )
    return reduced


def offer_parts(offers: DataFrame) -> DataFrame:
    """Per distinct offer: entry count, leg-time extremes and first carrier.

    This is the per-offer partial of the segment aggregation; pooling offers that
    share an id only has to combine these partials.
    """
    segs = all_segments("itineraries")
    return (
        offers
        .select("search_id", "offer_pos", F.col("id").alias("offer_id"),
                segs.alias("_segs"), price_label("price").alias("price"))
        .select(
            "search_id", "offer_id", "offer_pos", "price",
            segment_count(F.col("_segs")).cast("bigint").alias("entries"),
            F.array_min(F.transform("_segs", lambda s: s["departure"]["at"])).alias("departure"),
            F.array_max(F.transform("_segs", lambda s: s["arrival"]["at"])).alias("arrival"),
            first_carrier(F.col("_segs")).alias("carrier"),
        )
    )


def summarize_segments(offers: DataFrame) -> DataFrame:
    """The summary through the flat path: segments pooled per (search_id, id).

    Offers sharing an id within a search pool their segment entries: each of them
    gets the pooled departure, arrival, first carrier (by offer_pos, itinerary,
    segment) and stops, with its own price. Null ids take no part. With unique
    ids this equals :func:`summarize_offers`.

    Plan: per-offer partials (narrow, no shuffle), one hash exchange on
    (search_id, offer_id) that serves both the copy removal and the pooling window.
    """
    parts = (
        offer_parts(offers)
        .where(F.col("offer_id").isNotNull())
        .repartition("search_id", "offer_id")
        .distinct()
    )
    pool = Window.partitionBy("search_id", "offer_id")
    with_entries = F.when(F.col("entries") > 0, F.col("offer_pos"))
    pooled = parts.select(
        "search_id", "offer_id", "offer_pos", "price",
        F.sum("entries").over(pool).alias("_entries"),
        F.min("departure").over(pool).alias("departure"),
        F.max("arrival").over(pool).alias("arrival"),
        F.min_by(F.struct(F.col("carrier").alias("c")), with_entries).over(pool).alias("_first"),
    )
    return (
        pooled.where(F.col("_entries") > 0)
        .select("search_id", "offer_id", "offer_pos", "departure", "arrival",
                F.col("_first.c").alias("carrier"),
                (F.col("_entries") - 1).alias("stops"), "price")
    )


def aggregate_segments(segments: DataFrame) -> DataFrame:
    """Group a flat segment table per (search_id, offer_id).

    Expects the columns of :func:`offerlens.operators.flatten.segment_table`.
    Gives departure (smallest), arrival (largest), carrier of the first entry by
    (offer_pos, itinerary_pos, segment_pos) with nulls kept, and stops.
    """
    order = F.struct("offer_pos", "itinerary_pos", "segment_pos")
    return (
        segments.where(F.col("offer_id").isNotNull())
        .groupBy("search_id", "offer_id")
        .agg(F.min("departure").alias("departure"),
             F.max("arrival").alias("arrival"),
             F.min_by(F.struct(F.col("carrier").alias("c")), order).alias("_first"),
             (F.count(F.lit(1)) - 1).alias("stops"))
        .select("search_id", "offer_id", "departure", "arrival",
                F.col("_first.c").alias("carrier"), "stops")
    )


def attach_prices(aggregated: DataFrame, prices: DataFrame) -> DataFrame:
    """Inner equi-join of per-id aggregates to price rows.

    Null ids never match; an id held by several offers gives one row per price
    row. Both sides grow with the data, so the join is left to the planner.
    """
    return (
        aggregated.join(prices.select("search_id", "offer_id", "offer_pos", "price"),
                        ["search_id", "offer_id"], "inner")
        .select(*SUMMARY)
    )


def dedupe_offers(offers: DataFrame) -> DataFrame:
    """Keep per (search_id, id) the offer with the smallest offer_pos.

    A null id counts as one value. Returns search_id, offer_pos and offer_id of the
    kept offers; ``min`` is combined map-side, so a hot search is pre-reduced
    before the exchange.
    """
    return (
        offers.groupBy("search_id", F.col("id").alias("offer_id"))
        .agg(F.min("offer_pos").alias("offer_pos"))
        .select("search_id", "offer_pos", "offer_id")
    )


def keep_first_offers(offers: DataFrame) -> DataFrame:
    """The stored offer rows that :func:`dedupe_offers` keeps (copies removed)."""
    kept = dedupe_offers(offers).select("search_id", "offer_pos")
    return offers.join(kept, ["search_id", "offer_pos"], "left_semi").dropDuplicates(
        ["search_id", "offer_pos"])


def duplicate_offer_ids(offers: DataFrame) -> DataFrame:
    """Non-null ids held by two or more offers of one search."""
    return (
        offers.where(F.col("id").isNotNull())
        .select("search_id", F.col("id").alias("offer_id"), "offer_pos")
        .distinct()
        .groupBy("search_id", "offer_id")
        .agg(F.count(F.lit(1)).alias("offers"),
             F.min("offer_pos").alias("first_pos"),
             F.max("offer_pos").alias("last_pos"))
        .where(F.col("offers") >= 2)
    )


def offer_quality_report(offers: DataFrame) -> DataFrame:
    """Per stored search, counts of the defects that drop offers or values.

    rows counts stored rows (copies included), offers distinct offer_pos values.
    Over distinct offers: null ids, ids shared with another offer, offers without
    segment entries, null price labels, summarised offers with a null carrier,
    and summarised offers.

    The narrow per-row flags are clustered by search once; the copy count, the
    shared-id window and the per-search totals all reuse that one exchange.
    """
    segs = all_segments("itineraries")
    flags = (
        offers.select(
            "search_id", "offer_pos", F.col("id").alias("offer_id"),
            (segment_count(segs) == 0).alias("no_segments"),
            price_label("price").isNull().alias("null_price"),
            first_carrier(segs).isNull().alias("null_carrier"),
        )
        .repartition("search_id")
        .groupBy("search_id", "offer_pos", "offer_id", "no_segments", "null_price",
                 "null_carrier")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    holders = F.count(F.lit(1)).over(Window.partitionBy("search_id", "offer_id"))
    shared = F.col("offer_id").isNotNull() & (holders > 1)
    summarised = F.col("offer_id").isNotNull() & ~F.col("no_segments")
    return (
        flags.withColumn("shared_id", shared)
        .groupBy("search_id")
        .agg(
            F.sum("copies").alias("rows"),
            F.count(F.lit(1)).alias("offers"),
            F.count_if(F.col("offer_id").isNull()).alias("null_ids"),
            F.count_if("shared_id").alias("repeated_ids"),
            F.count_if(F.col("no_segments")).alias("no_segments"),
            F.count_if(F.col("null_price")).alias("null_prices"),
            F.count_if(summarised & F.col("null_carrier")).alias("null_carriers"),
            F.count_if(summarised).alias("summarised"),
        )
        .select("search_id", "rows", "offers", (F.col("rows") - F.col("offers")).alias("repeated_rows"),
                "null_ids", "repeated_ids", "no_segments", "null_prices", "null_carriers",
                "summarised")
    )
