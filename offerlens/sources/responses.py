"""Raw response files: classification, parsing, rejects and structure discovery.

A response file is a row with its ``path`` and ``body`` text (from a landing
table, or read from a folder with :func:`read_landing_folder`). Only paths
ending in ``.json`` are files of the job; the request sits in the
``origin=/destination=/departure_date=/adults=`` folders of the path.

A body must be one valid JSON value. A top-level array gives a row for each of its
elements, a single object one row. A field of another type reads as null, and a
number where text is expected reads as it is written (``99.50`` stays ``99.50``).
A small Python function checks each body and brings its elements into the shape of
the offer schema; ``from_json`` then makes the nested columns. Files are large rows, so
they reach Python in Spark's small row batches and not in Arrow's, which hold thousands.
"""

import json
import sys
from collections import Counter
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from offerlens import schema
from offerlens.functions import path_value
from offerlens.functions.times import wall_clock
from offerlens.storage import materialize

# Workers receive the functions below by value, so they need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OFFERS_JSON = T.ArrayType(schema.OFFER)

# Status of a response file.
IGNORED, EMPTY, REJECTED, READABLE = "ignored", "empty", "rejected", "readable"


def _as_response_files(files: DataFrame) -> DataFrame:
    """Whole-text file rows as response-file rows (search_id = file name)."""
    name = F.regexp_extract("path", "([^/]+)$", 1)
    return files.select(F.regexp_replace(name, "\\.json$", "").alias("search_id"),
                        F.lit(None).cast("bigint").alias("request_id"),
                        "received_at", "path", "body")


def _file_rows(reader, folder: str) -> DataFrame:
    return (reader.text(folder, wholetext=True)
            .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("body"),
                    wall_clock(F.col("_metadata.file_modification_time")).alias("received_at")))


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Response files of a landing folder (searched recursively) as path and body.

    Each file is one row (whole-text read); search_id is the file name without
    ``.json`` and received_at its modification time. Other files are listed too
    and later ignored by their path. A file with zero bytes gives no row.
    """
    return _as_response_files(_file_rows(spark.read.option("recursiveFileLookup", True), folder))


def stream_landing_folder(spark: SparkSession, folder: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Response files as they land in a folder, read as a stream.

    Same rows as :func:`read_landing_folder`; progress (which files were
    taken) is kept by the streaming query's checkpoint.
    """
    reader = spark.readStream.option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return _as_response_files(_file_rows(reader, folder))


class _Written(str):
    """A number as the file writes it."""


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _elements(body: str, **numbers) -> list | None:
    """The elements of a body's array, or its single object; null if it isn't one JSON value."""
    try:
        value = json.loads(body, parse_constant=_no_constant, **numbers)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, list) else [value] if isinstance(value, dict) else []


def _shaped(value, layout: T.DataType):
    """A parsed value as ``layout`` has it; null if it is of another type."""
    if isinstance(layout, T.StructType):
        return ({f.name: _shaped(value.get(f.name), f.dataType) for f in layout.fields}
                if isinstance(value, dict) else None)
    if isinstance(layout, T.ArrayType):
        return [_shaped(v, layout.elementType) for v in value] if isinstance(value, list) else None
    if isinstance(layout, T.StringType):
        return str(value) if isinstance(value, str) else None
    if isinstance(layout, T.BooleanType):
        return value if isinstance(value, bool) else None
    if isinstance(value, _Written):
        number = float(value)
        whole = isinstance(layout, T.IntegralType)
        return None if whole and not number.is_integer() else int(number) if whole else number
    return None


def _shaper(offer_type: T.ArrayType) -> Callable[[str | None], str | None]:
    """A UDF body: a file's elements as JSON of the offer type, null if it isn't valid."""
    def shape(body: str | None) -> str | None:
        found = None if body is None else _elements(body, parse_int=_Written, parse_float=_Written)
        return None if found is None else json.dumps([_shaped(v, offer_type.elementType) for v in found])

    return shape


def classify(files: DataFrame, offer_type: T.ArrayType = OFFERS_JSON) -> DataFrame:
    """Add ``status`` and the parsed ``offers`` array to each response file row."""
    is_json = F.col("path").endswith(".json")
    filled = F.coalesce(F.length("body"), F.lit(0)) > 0
    shaped = F.udf(_shaper(offer_type), "string", useArrow=False)("_text")
    status = (F.when(~is_json, IGNORED).when(~filled, EMPTY)
              .when(F.col("_shaped").isNull(), REJECTED).otherwise(READABLE))
    return (files.withColumn("_text", F.when(is_json & filled, F.col("body")))
            .withColumn("_shaped", shaped)
            .withColumn("status", status)
            .withColumn("offers", F.from_json("_shaped", offer_type))
            .drop("_text", "_shaped"))


def request_columns(path="path"):
    """The request values written into the folder names of a response path."""
    return [
        path_value(path, "origin").alias("origin"),
        path_value(path, "destination").alias("destination"),
        F.try_to_date(path_value(path, "departure_date"), "yyyy-MM-dd").alias("departure_date"),
        path_value(path, "adults").try_cast("int").alias("adults"),
    ]


def read_files(files: DataFrame, offer_type: T.ArrayType = OFFERS_JSON) -> DataFrame:
    """Response files classified and parsed once, without their text, for jobs that
    derive several outputs from them; see :func:`offers_of` and :func:`rejects_of`."""
    return materialize(_without_text(classify(files, offer_type)))


def _without_text(classified: DataFrame) -> DataFrame:
    return classified.withColumn("body_chars", F.length("body").cast("bigint")).drop("body")


def offers_of(classified: DataFrame) -> DataFrame:
    """One nested offer row per element of every readable file."""
    return classified.where(F.col("status") == READABLE).select(
        "search_id", "request_id", "received_at", *request_columns(),
        F.posexplode("offers").alias("offer_pos", "offer"),
    ).select("search_id", "request_id", "received_at", "origin", "destination",
             "departure_date", "adults", F.col("offer_pos").cast("int"), "offer.*")


def rejects_of(classified: DataFrame) -> DataFrame:
    """The files that aren't valid JSON, of those :func:`read_files` read."""
    return (classified.where(F.col("status") == REJECTED)
            .select("search_id", "path", "received_at", "body_chars"))


def parse_responses(files: DataFrame, offer_type: T.ArrayType = OFFERS_JSON) -> DataFrame:
    """One nested offer row per array element (or per single object) of every
    readable ``.json`` file, with offer_pos and the request from the path."""
    return offers_of(classify(files, offer_type))


def rejected_responses(files: DataFrame) -> DataFrame:
    """``.json`` files whose non-empty body is not valid JSON, to fetch again."""
    return rejects_of(_without_text(classify(files)))


def response_file_health(files: DataFrame) -> DataFrame:
    """Per arrival day: files, and how many were ignored, rejected, empty or
    gave offers, with the number of offers read."""
    c = classify(files).withColumn("_n", F.coalesce(F.array_size("offers"), F.lit(0)))
    readable = F.col("status") == READABLE
    return (c.groupBy(F.to_date("received_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("files"),
                 F.count_if(F.col("status") == IGNORED).alias("ignored"),
                 F.count_if(F.col("status") == REJECTED).alias("rejected"),
                 F.count_if((F.col("status") == EMPTY) | (readable & (F.col("_n") == 0)))
                 .alias("empty"),
                 F.count_if(readable & (F.col("_n") > 0)).alias("with_offers"),
                 F.sum(F.when(readable, F.col("_n")).otherwise(0)).cast("bigint").alias("offers")))


KIND_COUNTS = "array<struct<path: string, kind: string, offers: bigint>>"


def _kind_walker():
    """A UDF body counting the offers of a file that hold each (path, kind) pair.

    Defined inside a factory so that workers receive it by value.
    """
    def kind(v):
        if v is None:
            return "null"
        if isinstance(v, bool):
            return "boolean"
        if isinstance(v, (int, float)):
            return "number"
        if isinstance(v, str):
            return "string"
        return "array" if isinstance(v, list) else "object"

    def walk(v, path, found):
        if isinstance(v, dict):
            for k, child in v.items():
                p = f"{path}.{k}" if path else k
                found.add((p, kind(child)))
                walk(child, p, found)
        elif isinstance(v, list):
            p = f"{path}[]"
            for child in v:
                found.add((p, kind(child)))
                walk(child, p, found)

    def counts(body: str) -> list[tuple[str, str, int]]:
        offers = Counter()
        for offer in _elements(body) or ():
            found = set()
            walk(offer, "", found)
            offers.update(found)
        return [(path, kind, n) for (path, kind), n in offers.items()]

    return counts


def infer_responses(files: DataFrame) -> DataFrame:
    """Every field path of the offers with each JSON kind found there, and in how
    many offers. Offers are those :func:`parse_responses` reads, with all fields.

    A small Python function walks each file's JSON and gives one count for each pair in
    it, however many offers the file has; Spark adds the counts up.
    """
    bodies = classify(files).where(F.col("status") == READABLE).select("body")
    walker = F.udf(_kind_walker(), KIND_COUNTS, useArrow=False)
    return (bodies.select(F.inline(walker("body")))
            .groupBy("path", "kind").agg(F.sum("offers").alias("offers")))
