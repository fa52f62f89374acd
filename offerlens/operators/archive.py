"""Keeping the stored offer table small: outdated offers move to an archive beside it."""

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from offerlens.operators.landing import offer_table

CURRENT, ARCHIVE = "current", "archive"


# Tasks that share the trips of one departure date.
DATE_PARTS = 8


def with_place(rows: DataFrame, today: dt.date) -> DataFrame:
    """Distinct offer rows with ``place``: current while they can still answer a request.

    They can if their trip departs today or later and no newer search has the same route,
    date and travellers; the newest has the largest fetched_at, then the larger search_id.
    The rows move once: copies and searches of one trip meet in a task, which holds few
    departure dates and so can write them as they are.
    """
    part = F.pmod(F.xxhash64("origin", "destination", "adults"), F.lit(DATE_PARTS))
    trip = Window.partitionBy("departure_date", "_part", "origin", "destination", "adults")
    search = F.struct("fetched_at", "search_id")
    ahead = F.coalesce(F.col("departure_date") >= F.lit(today), F.lit(False))
    return (rows.withColumn("_part", part).repartition("departure_date", "_part").distinct()
            .withColumn("_newest", F.max(search).over(trip))
            .withColumn("place", F.when(ahead & search.eqNullSafe(F.col("_newest")), CURRENT).otherwise(ARCHIVE))
            .select(*rows.columns, "place"))


def archive_offers(stored: DataFrame, out_dir: str, today: dt.date) -> DataFrame:
    """Move outdated offers of the table in ``out_dir`` to its ``archive`` folder.

    The first run makes both from the ``stored`` offers, each distinct row once. Later runs
    move rows of the table itself, to which new responses may have been landed since (see
    :func:`offerlens.operators.landing.ingest_responses`), and rewrite only the departure
    dates that lose rows. Rows reach the archive before they leave the table, and arriving
    twice changes nothing, so a run that was stopped is made good by running it again.
    Returns all rows with their ``place``.
    """
    spark = stored.sparkSession
    table, archive = offer_table(out_dir, stored.schema), offer_table(f"{out_dir}/archive", stored.schema)
    if table.exists(spark):
        placed = with_place(table.read(spark), today)
        outdated = placed.where(F.col("place") == ARCHIVE)
        # a calendar bounds the number of dates
        dates = [r[0] for r in outdated.select("departure_date").distinct().collect()]
        if dates:
            archive.replace(archive.partitions(spark, dates).unionByName(outdated.drop("place")).distinct(), dates)
            kept = with_place(table.partitions(spark, dates), today).where(F.col("place") == CURRENT)
            table.replace(kept.drop("place"), dates)
    else:
        archive.create(with_place(stored, today).where(F.col("place") == ARCHIVE), dealt=True)
        ahead = stored.where(F.col("departure_date") >= F.lit(today))
        table.create(with_place(ahead, today).where(F.col("place") == CURRENT), dealt=True)
    return (table.read(spark).withColumn("place", F.lit(CURRENT))
            .unionByName(archive.read(spark).withColumn("place", F.lit(ARCHIVE)))
            .where("offer_pos is not null"))
