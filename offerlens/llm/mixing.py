"""Mix sources to target weights by drawing fixed-length blocks of words."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlens.llm.steps import stored
from offerlens.llm.words import split_words, text_buffer

WORD = r"[^\x20\x09-\x0D]+"
#: Words of one block.
BLOCK_WORDS = 128
#: Weights of the sources in code-point order, null last; repeated as often as needed.
WEIGHTS = (5, 2, 1)
#: Times that a source is used at most.
MOST = 3
#: Shards of the mixture; each draws its own number of blocks from every source.
OUTPUT_SHARDS = 64
#: Groups into which each source's documents are dealt, to number words without one long sort.
GROUPS = 1024
#: Slots that one task lists at a time.
_SLOTS = 100_000


def target_sizes(sizes: Sequence[int], weights: Sequence[float], most: float = MOST) -> list[float]:
    """Share the sum of all sizes by weight, with at most `most` times a source's own size.

    What is above that limit goes to the other sources by weight, until none is above.
    """
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        total = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / total >= most * sizes[i]}
        if not full:
            for i in open_:
                targets[i] = left * weights[i] / total
            break
        for i in full:
            targets[i] = float(most * sizes[i])
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def draw_counts(slots: Sequence[int], shards: int, seed: int) -> np.ndarray:
    """Blocks that each shard takes from each source, [shards, sources].

    Every shard draws a multinomial over what the sources still have to give, so counts vary
    between shards while each source's sum is exact.
    """
    random, left = np.random.default_rng(seed), np.array(slots, dtype=np.int64)
    counts = np.zeros((shards, len(left)), dtype=np.int64)
    for shard in range(shards):
        need = int(left.sum()) // (shards - shard)
        while need:
            drawn = np.minimum(random.multinomial(need, left / left.sum()), left)
            counts[shard] += drawn
            left -= drawn
            need -= int(drawn.sum())
    return counts


def permutation(source: str, epoch: int, n: int, seed: int) -> tuple[int, int]:
    """Factor and offset of a pseudorandom order of n blocks: i goes to (factor * i + offset) mod n.

    The factor shares no divisor with n, and factor * n stays within 64 bits.
    """
    digest = hashlib.sha256(f"{seed}/{epoch}/{source}".encode()).digest()
    factor = int.from_bytes(digest[:8]) % max(1, min(n, (1 << 62) // max(n, 1))) or 1
    while math.gcd(factor, n) != 1:
        factor -= 1
    return factor, int.from_bytes(digest[8:16]) % max(n, 1)


def mix_sources(rows: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST,
                block_words: int = BLOCK_WORDS, shards: int = OUTPUT_SHARDS, seed: int = 7,
                groups: int = GROUPS) -> tuple[DataFrame, DataFrame]:
    """Plan a mixture of sources. `rows` has doc_id, source and size (words).

    Each source's words, its documents laid end to end in a hashed order, are cut into blocks
    of `block_words`. Every output shard draws how many blocks it takes from each source. The
    source's slots run through pseudorandom orders of its blocks, one for each time it is
    used, and are joined with the blocks by index.

    Returns (documents, draws). documents: doc_id, source, size, source_size, target. draws:
    a row for each piece of a document in a drawn block: doc_id, shard, slot, epoch, and the
    words from_word to to_word. Documents without words are never drawn; a null source is a
    source of its own; equal rows are numbered one after the other. One row for each source
    reaches the driver.
    """
    spark = rows.sparkSession
    rows = rows.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"),
                       F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_key"),
                       F.pmod(F.xxhash64("doc_id"), F.lit(groups)).alias("_group"))
    rows = stored(rows, "mix_sizes")
    sums = stored(rows.groupBy("_key", "_group").agg(F.sum("size").alias("_words")), "mix_groups")
    found = sums.groupBy("_key").agg(F.sum("_words")).collect()
    sizes = dict(sorted(((k, n) for k, n in found), key=lambda kn: (kn[0] == "", kn[0])))
    targets = target_sizes(list(sizes.values()),
                           [weights[i % len(weights)] for i in range(len(sizes))], most)
    blocks = [-(-n // block_words) for n in sizes.values()]
    slots = [min(most * n, round(t / size * n)) if size else 0
             for n, t, size in zip(blocks, targets, sizes.values())]
    orders = []
    for (key, n), count in zip(zip(sizes, blocks), slots):
        orders.append([(*permutation(key, epoch, n, seed), n) for epoch in range(-(-count // n) if n else 0)])
    drawn, plan, at = draw_counts(slots, shards, seed), [], [0] * len(slots)
    for shard in range(shards):
        for i, key in enumerate(sizes):
            first, end = at[i], at[i] + int(drawn[shard, i])
            at[i] = end
            for epoch, (factor, offset, n) in enumerate(orders[i]):
                a, b = max(first, epoch * n), min(end, (epoch + 1) * n)
                if a < b:
                    plan.append((key, shard, epoch, a, b, factor, offset, n))
    sources = spark.createDataFrame([(k, n, t) for (k, n), t in zip(sizes.items(), targets)],
                                    "_key string, source_size long, target double")
    listed = (spark.createDataFrame(plan, "_key string, shard int, epoch int, _a long, _b long,"
                                          " _factor long, _offset long, _n long")
              .withColumn("_from", F.explode(F.sequence("_a", F.col("_b") - 1, F.lit(_SLOTS)))))
    chosen = (listed.repartition("_key", "_from")
              .withColumn("slot", F.explode(F.sequence(
                  "_from", F.least(F.col("_from") + _SLOTS, "_b") - 1)))
              .select("_key", "shard", "epoch", "slot", F.pmod(
                  F.col("_factor") * (F.col("slot") % F.col("_n")) + F.col("_offset"),
                  F.col("_n")).alias("_block")))

    before = Window.partitionBy("_key").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    bases = sums.select("_key", "_group", F.coalesce(F.sum("_words").over(before), F.lit(0)).alias("_base"))
    inner = (Window.partitionBy("_key", "_group").orderBy("doc_id", "size")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    start = F.col("_base") + F.col("_end") - F.col("size")
    spans = (rows.where("size > 0").withColumn("_end", F.sum("size").over(inner))
             .join(bases, ["_key", "_group"]).select("_key", "doc_id", "size", start.alias("_start")))
    first = F.col("_block") * block_words - F.col("_start")
    pieces = (spans.withColumn("_block", F.explode(F.sequence(
                  F.floor(F.col("_start") / block_words),
                  F.floor((F.col("_start") + F.col("size") - 1) / block_words))))
              .select("_key", "_block", "doc_id", F.greatest(first, F.lit(0)).alias("from_word"),
                      F.least(first + block_words, "size").alias("to_word")))
    # The slots are listed from a short plan, whose size would pass for theirs in a broadcast.
    draws = pieces.join(chosen.hint("merge"), ["_key", "_block"]).drop("_key", "_block")
    return rows.join(sources, "_key").drop("_key", "_group"), draws


def with_word_counts(documents: DataFrame) -> DataFrame:
    """doc_id, source and size: the number of words of the text, 0 for null."""
    return documents.select("doc_id", "source", F.coalesce(
        F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mixture takes, repeats counted."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    planned, draws = mix_sources(with_word_counts(documents))
    taken = draws.groupBy("doc_id").agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken"))
    return planned.join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def mixed_texts(documents: DataFrame) -> DataFrame:
    """The mixture as documents: a row for each drawn passage, with the columns of `documents`.

    Drawn neighbouring pieces of a document form one passage; a document drawn whole comes
    back as its whole text without outer white space. `n_chars`, if there, is the passage's.
    """
    _, draws = mix_sources(with_word_counts(documents))
    pieces = draws.groupBy("doc_id").agg(F.sort_array(F.collect_list(
        F.struct("epoch", "from_word", "to_word"))).alias("_pieces"))
    joined = documents.join(pieces, "doc_id")
    cut = joined.mapInArrow(_cut_passages, joined.drop("_pieces").schema)
    return cut.select(documents.columns)


def _cut_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = batch.schema.names
        data, bounds = text_buffer(batch["text"])
        rows, texts = [], []
        for i, pieces in enumerate(batch["_pieces"].to_pylist()):
            body = data[bounds[i] : bounds[i + 1]]
            words = split_words(body, np.array([0, len(body)]))
            runs: list[list[int]] = []
            for piece in pieces:
                epoch, a, b = piece["epoch"], piece["from_word"], piece["to_word"]
                if runs and runs[-1][0] == epoch and runs[-1][2] == a:
                    runs[-1][2] = b
                else:
                    runs.append([epoch, a, b])
            for _, a, b in runs:
                rows.append(i)
                texts.append(body[words.starts[a] : words.ends[b - 1]].tobytes().decode())
        out = batch.drop_columns(["_pieces"]).take(pa.array(rows, pa.int64()))
        out = out.set_column(names.index("text"), out.schema.field("text"),
                             pa.array(texts, out.schema.field("text").type))
        if "n_chars" in names:
            at = out.schema.names.index("n_chars")
            out = out.set_column(at, out.schema.field("n_chars"), pa.array(
                [len(t) for t in texts], out.schema.field("n_chars").type))
        yield out
