"""Flat tables cut out of the nested offers: prices, itineraries, segments.

Explodes are narrow (no shuffle); copies of stored rows are removed afterwards on
the flat rows, which are much smaller than the nested offers they come from.
"""

from pyspark.sql import DataFrame, functions as F

from offerlens.functions import price_label


def offer_prices(offers: DataFrame) -> DataFrame:
    """Each distinct offer's key and price label; null ids and offers without
    segments included."""
    return (
        offers.select("search_id", F.col("id").alias("offer_id"), "offer_pos",
                      price_label("price").alias("price"))
        .distinct()
    )


def rename_offer_id(offers: DataFrame) -> DataFrame:
    """The provider's ``id`` under the working key name ``offer_id``."""
    return offers.withColumnRenamed("id", "offer_id")


def offer_itineraries(offers: DataFrame) -> DataFrame:
    """The offer key and its itinerary array."""
    return rename_offer_id(offers).select("search_id", "offer_id", "offer_pos", "itineraries")


def explode_itineraries(offers: DataFrame) -> DataFrame:
    """One row per itinerary element with its 0-based position.

    A null or empty itinerary list gives no row; a null element gives a row with
    a null ``itinerary``.
    """
    return offer_itineraries(offers).select(
        "search_id", "offer_id", "offer_pos",
        F.posexplode("itineraries").alias("itinerary_pos", "itinerary"),
    )


def itinerary_segments(itineraries: DataFrame) -> DataFrame:
    """Each exploded itinerary's segment array (null for a null itinerary)."""
    return itineraries.select("search_id", "offer_id", "offer_pos", "itinerary_pos",
                              F.col("itinerary.segments").alias("segments"))


def itinerary_table(offers: DataFrame) -> DataFrame:
    """One row per itinerary with the size of its segment list.

    segment_count counts null elements too; it is null when the list or the
    itinerary element itself is null.
    """
    segs = F.col("itinerary.segments")
    return (
        explode_itineraries(offers)
        .select("search_id", "offer_id", "offer_pos", "itinerary_pos",
                F.when(segs.isNotNull(), F.size(segs)).alias("segment_count"))
        .distinct()
    )


def explode_segments(itineraries: DataFrame) -> DataFrame:
    """One row per segment entry of exploded itineraries, position kept.

    A null segment element gives a row with a null ``segment``.
    """
    return itinerary_segments(itineraries).select(
        "search_id", "offer_id", "offer_pos", "itinerary_pos",
        F.posexplode("segments").alias("segment_pos", "segment"),
    )


def segment_fields(segments: DataFrame) -> DataFrame:
    """Operating carrier and leg times of each segment; a null parent gives null."""
    return segments.select(
        "search_id", "offer_id", "offer_pos", "itinerary_pos", "segment_pos",
        F.col("segment.operating.carrierCode").alias("carrier"),
        F.col("segment.departure.at").alias("departure"),
        F.col("segment.arrival.at").alias("arrival"),
    )


def segment_table(offers: DataFrame) -> DataFrame:
    """Flat segment table: one row per leg of each distinct stored offer."""
    return segment_fields(explode_segments(explode_itineraries(offers))).distinct()
