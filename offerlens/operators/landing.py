"""Landing response files: summarising them, and merging them into stored offers."""

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from offerlens.operators.summary import summarize_offers
from offerlens.sources import responses, results
from offerlens.streaming.sinks import MergedTable

SEARCH_COLUMNS = ["search_id", "request_id", "fetched_at", "origin", "destination",
                  "departure_date", "adults", "offer_pos"]

RESPONSE_SUMMARY = ["search_id", "origin", "destination", "departure_date", "adults",
                    "offer_pos", "offer_id", "departure", "arrival", "carrier", "stops", "price"]


def summarize_responses(files: DataFrame, out_dir: str) -> DataFrame:
    """Read response files, summarise every offer, write each search's records.

    Writes under ``out_dir``: ``summary`` (all summary rows, Parquet),
    ``records/search_id=<id>/`` (the five record fields as JSON, nulls kept,
    replacing all earlier records, so a search that became empty keeps none) and ``rejects`` (files
    that are not valid JSON, with their path). Returns the written summary rows.
    """
    spark = files.sparkSession
    read = responses.read_files(files)
    summary = summarize_offers(responses.offers_of(read), ["origin", "destination", "departure_date", "adults"])
    summary.select(*RESPONSE_SUMMARY).write.mode("overwrite").parquet(f"{out_dir}/summary")
    stored = spark.read.parquet(f"{out_dir}/summary")
    results.write_results(stored, f"{out_dir}/records")
    responses.rejects_of(read).write.mode("overwrite").parquet(f"{out_dir}/rejects")
    return stored


def read_for(files: DataFrame, stored_layout: T.StructType) -> DataFrame:
    """Response files read once, with their offers shaped like the stored offer table.

    The offer part of the stored layout is the parse schema, so fields the provider
    sends but the table lacks are dropped and missing ones are null.
    """
    offer_fields = [f for f in stored_layout.fields if f.name not in SEARCH_COLUMNS]
    return responses.read_files(files, T.ArrayType(T.StructType(offer_fields)))


def landed_rows(read: DataFrame, stored_layout: T.StructType) -> DataFrame:
    """Rows for the stored offer table from files of :func:`read_for`.

    A search that found nothing has one row, whose offer_pos is null: it still replaces
    older searches. fetched_at is the file's arrival time.
    """
    answered = read.where(F.col("status").isin(responses.READABLE, responses.EMPTY))
    rows = answered.select("search_id", "request_id", F.col("received_at").alias("fetched_at"),
                           *responses.request_columns(),
                           F.posexplode_outer("offers").alias("offer_pos", "offer"))
    return (rows.select("*", "offer.*")
            .select(*[F.col(f.name).cast(f.dataType) for f in stored_layout.fields]))


def _answered() -> Column:
    """What a search answers: its request, or only itself if none is known."""
    return F.coalesce(F.concat(F.lit("request "), F.col("request_id").cast("string")),
                      F.concat(F.lit("search "), F.col("search_id")))


# Tasks that share the searches of one departure date.
DATE_PARTS = 8


def newest_searches(rows: DataFrame) -> DataFrame:
    """Offer rows of the newest search of each request, each row once.

    The newest has the largest fetched_at, then the larger search_id. Searches without a
    request are all kept; of a search that was stored again with other content, the later
    version. Which searches are outdated follows from their keys alone, and each of them
    joins the rows as a mark without an offer. So whole offers move once, to a task that
    holds few departure dates and can write them as they are.
    """
    columns = rows.columns
    rows = rows.withColumn("_answered", _answered())
    key = ["departure_date", "_answered", "search_id", "fetched_at"]
    version = F.struct("fetched_at", "search_id")
    outdated = (rows.select(*key).distinct()
                .withColumn("_newest", F.max(version).over(Window.partitionBy("_answered")))
                .where(~version.eqNullSafe(F.col("_newest"))).select(*key, F.lit(True).alias("_outdated")))
    part = F.pmod(F.xxhash64("_answered"), F.lit(DATE_PARTS))
    search = Window.partitionBy("departure_date", "_part", *key[1:]).orderBy(F.desc("_outdated"), "offer_pos")
    copy = (F.row_number().over(search) > 1) & F.lag("offer_pos").over(search).eqNullSafe(F.col("offer_pos"))
    return (rows.withColumn("_outdated", F.lit(False)).unionByName(outdated, allowMissingColumns=True)
            .withColumn("_part", part).repartition("departure_date", "_part")
            .withColumn("_drop", F.first("_outdated").over(search) | copy)
            .where(~F.col("_drop")).select(*columns))


def merge_offers(stored: DataFrame, files: DataFrame) -> DataFrame:
    """The stored offer table after landing the response files, as a new table.

    Per request only its newest search keeps its rows, even when it found nothing (see
    :func:`newest_searches`), so landing the same files twice gives the same table.
    """
    rows = landed_rows(read_for(files, stored.schema), stored.schema)
    return newest_searches(stored.unionByName(rows)).where("offer_pos is not null")


def offer_table(folder: str, layout: T.StructType) -> MergedTable:
    """A merged offer table, partitioned by departure date.

    It has the columns of the stored offers, and a row without offer_pos for each search
    that found nothing and is the newest of its request.
    """
    return MergedTable(folder, layout, partition="departure_date", key="search_id")


def land_rows(table: MergedTable, rows: DataFrame) -> None:
    """Merge rows of :func:`landed_rows` into the table, rewriting only the dates that they
    or the searches they replace belong to. Doing it again changes nothing."""
    spark = rows.sparkSession
    answered = rows.select(_answered().alias("_answered")).distinct()
    replaced = (table.read(spark).select("departure_date", _answered().alias("_answered"))
                .join(answered, "_answered", "left_semi"))
    # a calendar bounds the number of dates
    dates = [r[0] for r in replaced.select("departure_date").union(rows.select("departure_date")).distinct().collect()]
    if dates:
        table.replace(newest_searches(table.partitions(spark, dates).unionByName(rows)), dates)


def land_in(table: MergedTable, stored: DataFrame, rows: DataFrame) -> None:
    """Merge rows of :func:`landed_rows` into the table. The first ones make it, together
    with the ``stored`` offers, so that these are written once."""
    if table.exists(rows.sparkSession):
        land_rows(table, rows)
    else:
        table.create(newest_searches(stored.unionByName(rows)), dealt=True)


def ingest_responses(stored: DataFrame, files: DataFrame, out_dir: str) -> DataFrame:
    """Land response files in the offer table of ``out_dir`` and return its offers.

    The first run makes the table from the ``stored`` offers and the files. Later runs
    merge their files into it, rewriting only the departure dates that these touch.
    ``quarantine`` holds the last run's unreadable files with their path.
    """
    spark, layout = stored.sparkSession, stored.schema
    table = offer_table(out_dir, layout)
    read = read_for(files, layout)
    responses.rejects_of(read).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    land_in(table, stored, landed_rows(read, layout))
    return table.read(spark).where("offer_pos is not null")
