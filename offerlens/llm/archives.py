"""Web archives (WARC) with a two-level capture index.

Captures are sorted by key: the URL with its host reversed, then the page id. Index files hold
them in compressed blocks, followed by a sparse directory with the first key of each block. A
look-up binary-searches the directory, reads one block, and then the record's own range of bytes.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.steps import stored, task_count
from offerlens.storage import run_folder

#: Captures in one compressed block of the index.
BLOCK_LINES = 512
#: Equal payloads of at least so many bytes are stored once.
LEAST_BYTES = 0
#: Compression level of records and index blocks.
LEVEL = 3
CRAWL_DATE = "1970-01-01T00:00:00Z"

CAPTURES = "key string, file string, offset long, length long"
INDEX_FILES = "file string, low string, high string, directory long, size long"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"


def url_key(url: str | None) -> str:
    """`http://www.example.com/a?b#c` as `com,example)/a?b`; what isn't a URL stays as it is."""
    url = url or ""
    try:
        parts = urlsplit(url.strip())
        host, port = (parts.hostname or "").removeprefix("www."), parts.port
    except ValueError:
        return quote(url, safe="/:?&=%")
    if not host:
        return quote(url, safe="/:?&=%")
    port = f":{port}" if port and port not in (80, 443) else ""
    rest = quote((parts.path or "/") + (f"?{parts.query}" if parts.query else ""), safe="/:?&=%,;+@!$'()*~")
    return ",".join(reversed(host.split("."))) + port + ")" + rest


def capture_key(url: str | None, page_id: int) -> str:
    return f"{url_key(url)} {page_id:020d}"


def capture_keys(url: Column, page_id: Column) -> Column:
    """`capture_key` of columns."""
    @F.arrow_udf("string")
    def keys(urls: pa.Array, page_ids: pa.Array) -> pa.Array:
        return pa.array([capture_key(u, p) for u, p in zip(urls.to_pylist(), page_ids.to_pylist())], pa.string())

    return keys(url, page_id.cast("long"))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One compressed record. A revisit keeps the HTTP header, which states the payload's length."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head + payload if refers_to is None else head
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {CRAWL_DATE}",
             f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe='/:?&=%#,;+@!$()*~[]' + chr(39))}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    packer = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def read_record(packed: bytes) -> tuple[int, int, str, str, int | None, str | None, bytes]:
    """The fields of RECORDS and the payload (empty for a revisit)."""
    head, _, rest = zlib.decompress(packed, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    refers = fields.get("WARC-Refers-To")
    if fields["WARC-Type"] == "response":
        size, digest = len(payload), payload_digest(payload)
    else:
        size = int(next(x for x in http.split(b"\r\n") if x.startswith(b"Content-Length")).split(b": ")[1])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    number = lambda urn: int(urn.removeprefix("<urn:page:").removesuffix(">"))
    return (number(fields["WARC-Record-ID"]), size, digest, fields["WARC-Type"],
            number(refers) if refers else None, fields.get("WARC-Target-URI"), payload)


def _new_file(folder: str, ending: str) -> tuple[BinaryIO, str]:
    """A file of its own for each attempt of a task, so a repeated task disturbs nothing."""
    system, path = FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{ending}"
    return system.open_output_stream(f"{path}/{name}", compression=None), f"{folder}/{name}"


def _rows(rows: list[tuple], columns: str) -> pa.RecordBatch:
    names, kinds = zip(*(c.split() for c in columns.split(", ")))
    types = [{"string": pa.string(), "long": pa.int64()}[k] for k in kinds]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * len(names), types)], names)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """Write a record for each page (page_id, url, html) and return its captures.

    Of pages with equal payloads of at least `least_bytes`, the one with the largest page_id is
    a full response and the others are revisits that refer to it. A null html is an empty
    payload, a null url has no target. Each task writes one file; captures name only files of
    tasks that succeeded. page_id must not be null.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("html"))
    light = stored(pages.where(F.octet_length("html") >= least_bytes).select("page_id", F.sha1("html").alias("digest")), "payloads")
    firsts = stored(light.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
                    .where("n > 1").drop("n"), "payload_copies")
    revisits = light.join(firsts, "digest").where("page_id != refers_to").select("page_id", "refers_to").distinct()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, at, rows = None, 0, []
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "html", "refers_to"))):
                if out is None:
                    out, name = _new_file(folder, ".warc.gz")
                packed = record_bytes(page_id, url, html.encode(), refers_to)
                out.write(packed)
                rows.append((capture_key(url, page_id), name, at, len(packed)))
                at += len(packed)
        if out is not None:
            out.close()
        yield _rows(rows, CAPTURES)

    return stored(pages.join(revisits, "page_id", "left").select("page_id", "url", "html", "refers_to")
                  .mapInArrow(write, CAPTURES), "captures")


def build_index(captures: DataFrame, folder: str, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Sort captures into index files and return a row for each file with its first and last key."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, at, lines, directory, high = None, 0, [], [], ""

        def flush() -> int:
            packed = zlib.compress("\n".join(lines).encode(), LEVEL)
            directory.append((lines[0].split("\t", 1)[0], at, len(packed)))
            out.write(packed)
            lines.clear()
            return at + len(packed)

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None:
                    out, name = _new_file(folder, ".index")
                lines.append("\t".join(map(str, row)))
                high = row[0]
                if len(lines) == block_lines:
                    at = flush()
        if out is not None:
            if lines:
                at = flush()
            packed = zlib.compress(json.dumps(directory).encode(), LEVEL)
            out.write(packed)
            out.close()
            yield _rows([(name, directory[0][0], high, at, len(packed))], INDEX_FILES)

    tasks = task_count(captures.sparkSession)
    ordered = captures.repartitionByRange(tasks, "key").sortWithinPartitions("key")
    return stored(ordered.select("key", "file", "offset", "length").mapInArrow(write, INDEX_FILES), "index_files")


class _IndexFile:
    """One index file: its directory in memory, and the block read last."""

    def __init__(self, file: str, directory: int, size: int) -> None:
        system, path = FileSystem.from_uri(file)
        self.source, self.at = system.open_input_file(path), -1
        self.blocks = json.loads(zlib.decompress(self.source.read_at(size, directory)))
        self.keys = [b[0] for b in self.blocks]

    def find(self, low: str, high: str) -> Iterator[list[str]]:
        """Lines with low <= key <= high."""
        for k in range(max(0, bisect_left(self.keys, low) - 1), bisect_right(self.keys, high)):
            if k != self.at:
                _, at, size = self.blocks[k]
                lines = zlib.decompress(self.source.read_at(size, at)).decode().split("\n")
                self.at, self.lines = k, [line.split("\t") for line in lines]
            a = bisect_left(self.lines, low, key=lambda x: x[0])
            yield from self.lines[a : bisect_right(self.lines, high, key=lambda x: x[0])]


def find_captures(index: DataFrame, wanted: DataFrame) -> DataFrame:
    """Captures whose key lies between `low` and `high` of any row of `wanted`, once for each row.

    The list of index files is as long as the number of tasks that wrote them; it is all that
    the driver holds. Each look-up goes to the files whose range it meets.
    """
    files = sorted(index.collect(), key=lambda r: (r["low"], r["high"]))
    lows, highs = [r["low"] for r in files], [r["high"] for r in files]
    places = [(r["file"], r["directory"], r["size"]) for r in files]

    @F.arrow_udf("array<int>")
    def meeting(low: pa.Array, high: pa.Array) -> pa.Array:
        return pa.array([list(range(bisect_left(highs, a), bisect_right(lows, b)))
                         for a, b in zip(low.to_pylist(), high.to_pylist())], pa.list_(pa.int32()))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, file = None, None
        for batch in batches:
            found = []
            for k, low, high in zip(*(batch[c].to_pylist() for c in ("at", "low", "high"))):
                if k != number:
                    number, file = k, _IndexFile(*places[k])
                found += [(key, name, int(a), int(n)) for key, name, a, n in file.find(low, high)]
            yield _rows(found, CAPTURES)

    tasks = task_count(wanted.sparkSession)
    spread = (wanted.where("low is not null and high is not null")
              .select(F.explode(meeting("low", "high")).alias("at"), "low", "high"))
    return stored(spread.repartitionByRange(tasks, "at", "low").sortWithinPartitions("at", "low")
                  .mapInArrow(look_up, CAPTURES), "captures_found")


def read_records(captures: DataFrame) -> DataFrame:
    """The records of captures, each read by its range of bytes, in the order of the files."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source = None, None
        for batch in batches:
            rows = []
            for file, at, length in zip(*(batch[c].to_pylist() for c in ("file", "offset", "length"))):
                if file != name:
                    system, path = FileSystem.from_uri(file)
                    name, source = file, system.open_input_file(path)
                rows.append(read_record(source.read_at(length, at))[:-1])
            yield _rows(rows, RECORDS)

    tasks = task_count(captures.sparkSession)
    return (captures.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
            .mapInArrow(read, RECORDS))


def url_range(url: Column) -> tuple[Column, Column]:
    """`low` and `high` that meet all captures of a URL."""
    key = F.substring_index(capture_keys(url, F.lit(0)), " ", 1)
    return F.concat(key, F.lit(" ")), F.concat(key, F.lit(" ~"))


def archive_pages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every page to an archive, index it, and read each one back through the index."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    folder = out_dir or run_folder(spark, "archives")
    index = build_index(write_archives(pages, f"{folder}/warc"), f"{folder}/index")
    key = capture_keys(F.col("url"), F.col("page_id"))
    wanted = pages.select(key.alias("low")).withColumn("high", F.col("low"))
    return read_records(find_captures(index, wanted)).drop("url")
