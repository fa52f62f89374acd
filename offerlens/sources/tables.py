"""Readers for the stored tables of a tables folder.

Each reader passes an explicit schema, so Parquet reads only the listed columns
(nested ones included) and no inference pass runs.
"""

from pyspark.sql import DataFrame, SparkSession

from offerlens import schema


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, layout=None) -> DataFrame:
    reader = spark.read
    if layout is not None:
        reader = reader.schema(layout)
    return reader.parquet(table_path(tables_dir, name))


def stored_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored offers, one row per offer, with the nested fields the jobs read."""
    return read_table(spark, tables_dir, "flight_offers", schema.STORED_OFFER)


def full_stored_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored offers with every column, for jobs that rewrite the table."""
    return read_table(spark, tables_dir, "flight_offers")


def search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw search-form log."""
    return read_table(spark, tables_dir, "search_requests", schema.SEARCH_REQUEST)


def view_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks on the result table."""
    return read_table(spark, tables_dir, "view_actions", schema.VIEW_ACTION)


def offer_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Response files waiting to be landed: path and body text per file."""
    return read_table(spark, tables_dir, "offer_responses", schema.RESPONSE_FILE)


def stream_folder(spark: SparkSession, folder: str, layout, pattern: str = "*.parquet",
                  files_per_batch: int | None = None) -> DataFrame:
    """A folder of Parquet files read as a stream, oldest files first.

    New files landing in the folder are picked up by later micro-batches;
    ``files_per_batch`` bounds the size of one micro-batch.
    """
    reader = spark.readStream.schema(layout).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(folder)


def stream_table(spark: SparkSession, tables_dir: str, name: str, layout) -> DataFrame:
    """One stored table of a tables folder read as a stream.

    The table may be a folder of part files or a single file. Streams read folders, so
    a single file is picked out of the tables folder by its name.
    """
    path = table_path(tables_dir, name)
    files = spark.read.schema(layout).parquet(path).inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{name}.parquet"):
        return stream_folder(spark, tables_dir, layout, pattern=f"{name}.parquet")
    return stream_folder(spark, path, layout)
