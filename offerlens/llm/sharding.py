"""Deal rows to shards on a consistent-hash ring with virtual nodes and bounded loads."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Cells of the ring. A cell's rows are numbered by one task, so more rows want more cells.
CELLS = 1 << 14
#: Virtual nodes of each shard.
VIRTUAL_NODES = 128


def ring(shards: int, cells: int = CELLS, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, clockwise.

    A node's cell depends on its shard and number alone, so a new shard moves no node.
    """
    nodes = []
    for shard in range(shards):
        for node in range(virtual_nodes):
            digest = hashlib.sha1(f"{shard}/{node}".encode()).digest()
            nodes.append((int.from_bytes(digest[:8]) % cells, digest[8:], shard))
    return [(cell, shard) for cell, _, shard in sorted(nodes)]


def place(counts: dict[int, int], shards: int, cells: int = CELLS,
          virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int, int, int, int]]:
    """Send each cell's rows to the next virtual node, and on from shards that are full.

    Shards hold equally many rows, the first ones one more if they don't divide evenly.
    Returns (cell, first rank, end rank, shard, slot of the first rank). A cell's rows are
    cut only where a shard fills up, so there are at most `cells + shards` entries.
    """
    total = sum(counts.values())
    free = [total // shards + (shard < total % shards) for shard in range(shards)]
    used = [0] * shards
    nodes, parts, at = ring(shards, cells, virtual_nodes), [], 0
    for cell in sorted(counts):
        while at < len(nodes) and nodes[at][0] < cell:
            at += 1
        rank, step = 0, at
        while rank < counts[cell]:
            shard = nodes[step % len(nodes)][1]
            step += 1
            if free[shard]:
                n = min(free[shard], counts[cell] - rank)
                parts.append((cell, rank, rank + n, shard, used[shard]))
                rank, free[shard], used[shard] = rank + n, free[shard] - n, used[shard] + n
    return parts


def assign_shards(rows: DataFrame, shards: int, key: str = "doc_id", cells: int = CELLS,
                  virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """Add `shard` (0 to shards - 1) and `slot` (0, 1, ... without gaps in each shard).

    A row goes to the first virtual node clockwise of its key's hash. Where that node's
    shard is full, it continues to the next one. Shards differ by one row at most, and a
    change of the number of shards moves few rows beyond those that the new shares require.

    Only row counts per ring cell reach the driver. A row with a null key is placed by its other
    columns; rows with equal keys are ordered by all their columns, and equal rows are
    interchangeable. An empty table stays empty. Existing columns named `shard` or `slot`
    are replaced.
    """
    rows = rows.drop("shard", "slot")
    content = _row_hash(rows)
    place_on_ring = F.when(F.col(key).isNull(), content).otherwise(F.xxhash64(key))
    cell = F.pmod(place_on_ring, F.lit(cells)).cast("int")
    counts = {r["cell"]: r["count"] for r in rows.groupBy(cell.alias("cell")).count().collect()}
    parts = rows.sparkSession.createDataFrame(
        place(counts, shards, cells, virtual_nodes),
        "part_cell int, first long, end long, shard int, first_slot long")
    # the row's own columns stay in a struct, so that they may have any names
    whole = F.struct(*(F.col(f"`{c}`") for c in rows.columns))
    order = Window.partitionBy("cell").orderBy("ring", "key", "content")
    ranked = (rows.select(whole.alias("row"), cell.alias("cell"), place_on_ring.alias("ring"),
                          F.col(key).alias("key"), content.alias("content"))
              .withColumn("rank", F.row_number().over(order) - 1))
    inside = ((F.col("cell") == F.col("part_cell")) & (F.col("rank") >= F.col("first"))
              & (F.col("rank") < F.col("end")))
    return ranked.join(F.broadcast(parts), inside).select(
        "row.*", "shard", (F.col("first_slot") + F.col("rank") - F.col("first")).alias("slot"))


def _row_hash(rows: DataFrame) -> Column:
    """A hash of all columns that can be hashed (maps can't)."""
    plain = [f.name for f in rows.schema if "map<" not in f.dataType.simpleString()]
    return F.xxhash64(*(F.col(f"`{c}`") for c in plain))


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Shard and slot of every document, with its size in bytes and its text's CRC-32.

    The size counts 8 bytes for the id besides the text's UTF-8 bytes.
    """
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    sized = documents.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                             F.crc32(text).alias("text_crc32"))
    return assign_shards(sized, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
