"""Find benchmark passages in documents by spaced-seed hashing."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.words import NOT_ALPHANUMERIC, Words, mix, slices, split_words, text_buffer

#: Positions that each seed compares; it ignores those between them. Together they meet every
#: window of 8 to 13 words in which at least four fifths of the words agree.
SEEDS = ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5), (0, 1, 3, 6, 7))
#: Words of the window in which SIMILARITY must hold; items of fewer words are compared whole.
WINDOW = 13
#: Items of fewer words are too short to tell a changed copy from chance; all their words must agree.
SHORTEST = 8
SIMILARITY = 0.8
#: Benchmark text that is sent to all tasks at once. A larger benchmark is handled in parts.
PART_BYTES = 16 << 20

OVERLAPS = ("doc_id long, item_id long, matched_words int, item_words int, "
            "from_word int, to_word int")


class Benchmark(NamedTuple):
    """Words of benchmark items and a sorted table of hashes for each seed."""

    ids: np.ndarray
    words: Words
    seeds: list[tuple[tuple[int, ...], np.ndarray, np.ndarray, np.ndarray]]  # seed; is a hash there; hashes; places


def seed_hashes(hashes: np.ndarray, seed: tuple[int, ...]) -> np.ndarray:
    """A hash of the seed's positions, for each place where it fits."""
    n = max(0, len(hashes) - seed[-1])
    total = np.zeros(n, dtype=np.uint64)
    for place in seed:
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[place : place + n]
    return mix(total)


def index_benchmark(ids: list[int], texts: list[str | None]) -> Benchmark:
    data, bounds = text_buffer(pa.array(texts, pa.string()))
    words = split_words(data, bounds, NOT_ALPHANUMERIC)
    item = np.repeat(np.arange(len(ids)), np.diff(words.first))
    length, seeds = np.diff(words.first), []
    short = [(tuple(range(n)), length == n) for n in np.unique(length[(length > 0) & (length < SHORTEST)])]
    for seed, items in [(seed, length >= SHORTEST) for seed in SEEDS] + short:
        hashes = seed_hashes(words.hashes, seed)
        at = np.flatnonzero((item[: len(hashes)] == item[seed[-1] :]) & items[item[: len(hashes)]])
        at = at[np.argsort(hashes[at], kind="stable")]
        there = np.zeros(1 << 20, dtype=bool)
        there[hashes[at] >> np.uint64(44)] = True
        seeds.append((seed, there, hashes[at], at))
    return Benchmark(np.array(ids, dtype=np.int64), words, seeds)


def _lines(words: Words, benchmark: Benchmark) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, item, shift) of every seed hit, once each; shift: document word - item word."""
    document = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    item = np.repeat(np.arange(len(benchmark.ids)), np.diff(benchmark.words.first))
    found = []
    for seed, there, hashes, places in benchmark.seeds:
        codes = seed_hashes(words.hashes, seed)
        at = np.flatnonzero(there[codes >> np.uint64(44)])
        low = np.searchsorted(hashes, codes[at], side="left")
        n = np.searchsorted(hashes, codes[at], side="right") - low
        at, low, n = at[n > 0], low[n > 0], n[n > 0]
        nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        place, at = places[np.repeat(low, n) + nth], np.repeat(at, n)
        found.append(np.stack((document[at], item[place], at - place)))
    lines = np.concatenate(found, axis=1)
    lines = lines[:, np.lexsort(lines)]
    new = np.ones(lines.shape[1], dtype=bool)
    new[1:] = (lines[:, 1:] != lines[:, :-1]).any(axis=0)
    return tuple(lines[:, new])


def overlaps(words: Words, benchmark: Benchmark) -> list[tuple[int, int, int, int, int, int]]:
    """(document, item id, equal words, item's words, first word, end word) of each overlap.

    Words of the document and of the item are compared side by side along each line that a
    seed hit gives. An overlap is the union of all windows that are similar enough; of
    several lines for the same document and item, the one with most equal words counts.
    """
    document, item, shift = _lines(words, benchmark)
    length = np.diff(benchmark.words.first)[item]
    best: dict[tuple[int, int], tuple[int, int, int, int]] = {}
    for n in np.unique(length):
        window = min(int(n), WINDOW)
        need = math.ceil(SIMILARITY * window) if n >= SHORTEST else window
        same_length = np.flatnonzero(length == n)
        for part in np.array_split(same_length, len(same_length) * int(n) // 1_000_000 + 1):
            theirs = benchmark.words.first[item[part], None] + np.arange(n)
            ours = theirs + shift[part, None]
            inside = (ours >= words.first[document[part], None]) & (ours < words.first[document[part] + 1, None])
            equal = inside & (words.hashes[np.where(inside, ours, 0)] == benchmark.words.hashes[theirs])
            sums = np.concatenate((np.zeros((len(part), 1), int), equal.cumsum(axis=1)), axis=1)
            similar = sums[:, window:] - sums[:, :-window] >= need
            for k in np.flatnonzero(similar.any(axis=1)):
                at = np.flatnonzero(similar[k])
                a, b = int(at[0]), int(at[-1]) + window
                low = int(ours[k, 0] - words.first[document[part[k]]])
                key = int(document[part[k]]), int(item[part[k]])
                own = int(sums[k, b] - sums[k, a]), int(n), max(0, low + a), low + b
                best[key] = max(best.get(key, own), own)
    return [(d, int(benchmark.ids[i]), *rest) for (d, i), rest in sorted(best.items())]


def _parts(benchmark: DataFrame) -> Iterator[Benchmark]:
    """The benchmark's index, in parts of about PART_BYTES of text."""
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-total // PART_BYTES)
    for k in range(n):
        own = F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k
        rows = benchmark.where(own).select("item_id", "text").collect()
        yield index_benchmark([r["item_id"] for r in rows], [r["text"] for r in rows])


def _in_batch(batch: pa.RecordBatch, benchmark: Benchmark) -> Iterator[tuple[int, ...]]:
    data, bounds = text_buffer(batch["text"])
    for a, b in slices(bounds):
        words = split_words(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a], NOT_ALPHANUMERIC)
        for row, *rest in overlaps(words, benchmark):
            yield a + row, *rest


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item that share a passage.

    Words are runs of letters and digits, upper and lower case alike. A passage counts if in
    some 13 neighbouring words of the item (in all of them, if it has 8 to 12) at least four
    fifths stand in the document at the same places. Items with fewer words count if the document
    holds them word for word. Null and empty texts match nothing; equal items are each reported.
    Only `doc_id` and `text` are read.

    The benchmark reaches the tasks in parts of bounded size, each with a scan of its own.
    """
    def search(part: Benchmark) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch["doc_id"].to_pylist()
                found = [(ids[row], *rest) for row, *rest in _in_batch(batch, part)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*found) if found else [()] * 6,
                                                    [pa.int64()] * 2 + [pa.int32()] * 4)],
                    ["doc_id", "item_id", "matched_words", "item_words", "from_word", "to_word"])
        return run

    result = documents.sparkSession.createDataFrame([], OVERLAPS)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    for part in _parts(benchmark):
        result = result.union(texts.mapInArrow(search(part), OVERLAPS))
    return result


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no passage with any benchmark item, with all their columns."""
    def keep(part: Benchmark) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, dtype=bool)
                clean[[row for row, *_ in _in_batch(batch, part)]] = False
                yield batch.filter(pa.array(clean))
        return run

    for part in _parts(benchmark):
        documents = documents.mapInArrow(keep(part), documents.schema)
    return documents


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a passage of a benchmark item, with the item and the place."""
    return benchmark_overlaps(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                              spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
