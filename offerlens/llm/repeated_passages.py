"""Remove passages that occur more than once, by matching suffixes one bucket at a time.

A passage is a string of LENGTH bytes. Comparing all suffixes that deep would mean moving each
of them, so a sample of positions, the anchors, covers every passage: an anchor is where the
smallest hash of CORE bytes within the passage stands. Equal passages have their anchors at
the same place, so the anchor's rank (a fingerprint shared by equal strings) settles long ties.
Suffixes are bucketed by that rank. Only buckets with several suffixes are compared further, first
by runs of neighbouring suffixes and last one by one, and just where a repeat begins or ends.

Within a bucket, equal fingerprints are grouped and suffixes are not sorted: a passage is cut if
it occurs elsewhere, whatever its place in the order, and a run of suffixes takes one fingerprint
where sorting would move the text of each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.steps import stored
from offerlens.llm.words import prefix_codes, slices, span_hashes, text_buffer

LENGTH = 400
#: Bytes whose hash makes an anchor; fewer give fewer anchors, more give fewer false leads.
CORE = 128
#: Neighbouring suffixes that are compared together before they are compared one by one.
RUN = 16

#: Suffixes starting at bytes first to last of a document, all with one anchor. `core` is a
#: fingerprint of bytes common to them, `whole` of all their passages' bytes; wanted: whether
#: they are still to be decided or only there to be compared with.
_SUFFIXES = "row long, first long, last long, anchor long, core long, whole long, wanted boolean"


def anchored_runs(data: np.ndarray, bounds: np.ndarray, length: int, core: int) -> tuple[np.ndarray, ...]:
    """(text, first, last, anchor, core hash, whole hash) of all runs of starts with one anchor."""
    starts = [np.arange(a, b - length + 1) for a, b in zip(bounds, bounds[1:]) if b - a >= length]
    if not starts:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    start, sums = np.concatenate(starts), prefix_codes(data)
    at = np.arange(len(data) - core + 1)
    hashes = span_hashes(sums, at, at + core)
    window = length - core + 1
    ranked = np.full(-(-len(at) // window) * window, ~np.uint64(0))
    ranked[: len(at)] = (hashes & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    ranked = ranked.reshape(-1, window)
    before = np.minimum.accumulate(ranked, axis=1).ravel()
    after = np.minimum.accumulate(ranked[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(after[start], before[start + window - 1]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.searchsorted(bounds, start, side="right") - 1
    new = np.ones(len(start), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    first, last = start[at], start[np.append(at[1:], len(start)) - 1]
    text, anchor = text[at], anchor[at]
    base = bounds[text]
    return text, first - base, last - base, anchor - base, hashes[anchor], span_hashes(sums, first, last + length)


def _batch(row: np.ndarray, first, last, anchor, core, whole, wanted) -> pa.RecordBatch:
    numbers = [np.ascontiguousarray(c).view(np.int64) for c in (row, first, last, anchor, core, whole)]
    return pa.RecordBatch.from_arrays([*map(pa.array, numbers), pa.array(wanted)],
                                      ["row", "first", "last", "anchor", "core", "whole", "wanted"])


def _find_runs(length: int, core: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, (data, bounds) = batch["row"].to_numpy(), text_buffer(batch["text"])
            for a, b in slices(bounds):
                text, *rest = anchored_runs(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a], length, core)
                yield _batch(rows[a + text], *rest, np.ones(len(text), dtype=bool))
    return run


def _split(length: int, size: int) -> Callable:
    """Cut runs of suffixes into runs of at most `size`, at the same distances from the anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, n, packed, runs in zip(*(batch[c].to_pylist() for c in ("row", "n_bytes", "packed", "runs"))):
                sums = prefix_codes(np.frombuffer(pa.decompress(packed, n, "zstd"), dtype=np.uint8))
                first, last, anchor, wanted = (np.array([r[c] for r in runs]) for c in ("first", "last", "anchor", "wanted"))
                low, high = (anchor - last) // size, (anchor - first) // size
                n = high - low + 1
                of = np.repeat(np.arange(len(runs)), n)
                step = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
                near = anchor[of] - step * size
                far = near - size + 1
                a, b = np.maximum(first[of], far), np.minimum(last[of], near)
                yield _batch(np.full(len(of), row), a, b, anchor[of], span_hashes(sums, near, far + length),
                             span_hashes(sums, a, b + length), wanted[of])
    return run


def _match_buckets(suffixes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decide runs of suffixes as far as their fingerprints allow.

    Returns those whose passages all occur elsewhere, and the runs to be cut and compared again:
    undecided ones, and one of each kind that they may share passages with.
    """
    suffixes = stored(suffixes, "suffixes")
    several = suffixes.groupBy("core").agg(F.count("*").alias("n"), F.max("wanted").alias("any"))
    bucketed = stored(suffixes.join(stored(several.where("n > 1 and any").select("core"), "suffix_buckets"), "core"),
                      "suffixes_bucketed")
    kinds = stored(bucketed.groupBy("core", "whole").agg(F.count("*").alias("n"), F.min(
        F.struct("row", "first", "last", "anchor", "wanted")).alias("one")), "suffix_kinds")
    repeated = bucketed.where("wanted").join(kinds.where("n > 1").select("core", "whole"), ["core", "whole"])
    open_ = F.col("one.wanted") & (F.col("n") == 1)
    undecided = stored(kinds.where(open_).select("core").distinct(), "suffix_buckets")
    again = kinds.join(undecided, "core").select("one.row", "one.first", "one.last", "one.anchor", open_.alias("wanted"))
    return repeated.select("row", "first", "last"), again


def _with_texts(texts: DataFrame, runs: DataFrame) -> DataFrame:
    grouped = runs.groupBy("row").agg(F.collect_list(F.struct("first", "last", "anchor", "wanted")).alias("runs"))
    return texts.join(grouped, "row").select("row", "n_bytes", "packed", "runs")


def repeated_starts(texts: DataFrame, packed: DataFrame, length: int = LENGTH, core: int = CORE) -> DataFrame:
    """(row, first, last): starts of passages of `length` bytes that also start anywhere else.

    `texts` has row and text, `packed` the same texts compressed: row, n_bytes, packed.
    """
    whole, again = _match_buckets(texts.mapInArrow(_find_runs(length, core), _SUFFIXES))
    needed = stored(_with_texts(packed, again), "suffix_texts")
    part, again = _match_buckets(needed.mapInArrow(_split(length, RUN), _SUFFIXES))
    single, _ = _match_buckets(_with_texts(needed.drop("runs"), again).mapInArrow(_split(length, 1), _SUFFIXES))
    return whole.union(part).union(single)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = text_buffer(batch["text"])
        packed = [pa.compress(data[a:b].tobytes(), "zstd", asbytes=True) for a, b in zip(bounds, bounds[1:])]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["row"], pa.array(np.diff(bounds)), pa.array(packed, pa.binary())],
                                         ["doc_id", "row", "n_bytes", "packed"])


def _remove(length: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, n, packed, starts in zip(*(batch[c].to_pylist() for c in ("doc_id", "n_bytes", "packed", "starts"))):
                body = np.frombuffer(pa.decompress(packed, n, "zstd"), dtype=np.uint8)
                edges = np.zeros(n + 1, dtype=np.int64)
                for s in starts or ():
                    edges[s["first"]] += 1
                    edges[s["last"] + length] -= 1
                covered = np.cumsum(edges)[:-1] > 0
                kept = body[~covered].tobytes()
                out.append((doc_id, n, int(covered.sum()), int((covered[1:] & ~covered[:-1]).sum() + covered[:1].sum()), kept))
            columns = list(zip(*out)) or [()] * 5
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.binary())],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    return run


def remove_repeated_passages(documents: DataFrame, length: int = LENGTH, core: int = CORE) -> DataFrame:
    """Cut every byte that belongs to a string of `length` bytes found at two places or more.

    Reads doc_id (a whole number) and text. Returns per row: doc_id, n_bytes, n_removed,
    n_spans (the cuts) and kept (the bytes left; a cut may fall within a character). Places
    count in the same document too, and may overlap; all are judged on the uncut texts, and no
    string reaches over two documents. Shorter, empty and null texts (empty) lose nothing.
    Repeated rows are copies of each other.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                             F.xxhash64("doc_id", "text").alias("row"))
    packed = texts.mapInArrow(_pack, "doc_id long, row long, n_bytes long, packed binary")
    starts = repeated_starts(texts.select("row", "text"), packed.select("row", "n_bytes", "packed"), length, core)
    grouped = starts.groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("starts"))
    return packed.join(grouped, "row", "left").select("doc_id", "n_bytes", "packed", "starts").mapInArrow(
        _remove(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def cut_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses as passages repeated elsewhere, and a digest of what it keeps."""
    cut = remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
