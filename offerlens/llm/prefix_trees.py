"""The prefix tree of a corpus of conversations, built in ranges that are merged at their edges.

Conversations are sorted by their turns and dealt out in ranges. Each range numbers its turns,
inserts its conversations into a ternary search tree and reads the nodes' figures off it. A node
can only occur in other ranges too if it is on the path of a range's first or last conversation;
these few nodes are merged in the order of the ranges.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens.llm.steps import stored, task_count

#: A turn's code: 16 bytes of a digest of its role and text, and 4 with the text's size.
CODE = 20
#: Turns in a range, about.
RANGE_TURNS = 500_000
#: Conversation ids in one row of those that end at a node of several ranges.
PIECE = 50_000

#: Rows of a range: finished nodes, nodes at its edges, and the ids of conversations ending there.
_INNER, _EDGE, _ENDS = range(3)
_NOTHING = hashlib.sha256(b"").hexdigest()

_FIGURES = ["conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
_RANGE_ROWS = pa.schema([
    ("kind", pa.int32()), ("shard", pa.int32()), ("slot", pa.int32()), ("parent_slot", pa.int32()), ("depth", pa.int64()),
    ("code", pa.binary()), *((c, pa.int64()) for c in _FIGURES), ("parent_conv_id", pa.int64()), ("ends", pa.string())])
_MERGED_ROWS = pa.schema([
    ("shard", pa.int32()), ("slot", pa.int32()), ("node", pa.int64()), ("parent", pa.int64()), ("depth", pa.int64()),
    *((c, pa.int64()) for c in _FIGURES)])


def _ddl(layout: pa.Schema) -> str:
    names = {pa.int32(): "int", pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in layout)


class SearchTree:
    """A ternary search tree over sequences of numbers. Node 0 is the root, the empty sequence."""

    def __init__(self):
        self.key, self.low, self.high, self.down = [-1], [0], [0], [0]

    def insert(self, sequence: list[int]) -> int:
        """The node of a sequence, made with all nodes before it where they are missing."""
        at, links = 0, self.down
        for number in sequence:
            links, node = self.down, at
            while links[node]:
                node = links[node]
                if number == self.key[node]:
                    break
                links = self.low if number < self.key[node] else self.high
            else:
                links[node] = len(self.key)
                node = len(self.key)
                self.key.append(number)
                for link in (self.low, self.high, self.down):
                    link.append(0)
            at = node
        return at

    def preorder(self) -> tuple[list[int], list[int], list[int]]:
        """All nodes, parents first and siblings by number; each node's parent, and its depth."""
        order, parent, depth = [0], [-1] * len(self.key), [0] * len(self.key)
        stack = [(self.down[0], 0, False)]
        while stack:
            node, above, passed = stack.pop()
            if not node:
                continue
            if passed:
                order.append(node)
                parent[node], depth[node] = above, depth[above] + 1
                stack += [(self.high[node], above, False), (self.down[node], node, False)]
            else:
                stack += [(node, above, True), (self.low[node], above, False)]
        return order, parent, depth


def median_first(n: int) -> Iterator[int]:
    """The numbers 0 to n - 1, each range's median before the others, which balances a search tree."""
    ranges = [(0, n)]
    for low, high in ranges:
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(low, middle), (middle + 1, high)]


def _range_nodes(shard: int, ids: list[int], paths: list[bytes]) -> Iterator[pa.RecordBatch]:
    """The nodes of one range's conversations, given in order."""
    starts = [i for i in range(len(paths)) if not i or paths[i] != paths[i - 1]]
    ending = [ids[a:b] for a, b in zip(starts, [*starts[1:], len(ids)])]
    paths = [paths[i] for i in starts]
    codes, numbers = np.unique(np.frombuffer(b"".join(paths), dtype=f"V{CODE}").view(f"S{CODE}"), return_inverse=True)
    sizes = np.frombuffer(codes.astype(f"S{CODE}").tobytes(), dtype=np.uint8).reshape(-1, CODE)[:, -4:].copy().view(">u4")[:, 0].tolist()
    numbers = numbers.tolist()
    bounds = np.cumsum([0] + [len(p) // CODE for p in paths]).tolist()
    tree, ends = SearchTree(), {}
    for i in median_first(len(paths)):
        ends[tree.insert(numbers[bounds[i] : bounds[i + 1]])] = i
    order, parent, depth = tree.preorder()
    edge = {0}
    for i in (0, len(paths) - 1):
        node = next(n for n, k in ends.items() if k == i)
        while node > 0:
            edge.add(node)
            node = parent[node]
    n = len(order)
    members, first, children, leaves, saved = [0] * n, [None] * n, [0] * n, [0] * n, [0] * n
    for node in reversed(order):
        own = ending[ends[node]] if node in ends else []
        members[node] += len(own)
        if own and (first[node] is None or own[0] < first[node]):
            first[node] = own[0]
        if node in edge:
            continue
        above = parent[node]
        leaves[node] += not children[node]
        saved[node] += (members[node] - 1) * sizes[tree.key[node]]
        members[above] += members[node]
        children[above] += 1
        leaves[above] += leaves[node]
        saved[above] += saved[node]
        if first[above] is None or first[node] < first[above]:
            first[above] = first[node]
    slots, rows = {node: slot for slot, node in enumerate(node for node in order if node in edge)}, []
    for node in order:
        own, above = ending[ends[node]] if node in ends else [], parent[node]
        figures = (first[node], members[node], children[node], leaves[node], saved[node])
        if node in edge:
            rows.append((_EDGE, shard, slots[node], None, depth[node], codes[tree.key[node]].ljust(CODE, b"\0") if node else b"", *figures, None, None))
            rows += [(_ENDS, shard, slots[node], None, at, None, *[None] * 6, ",".join(map(str, own[at : at + PIECE])))
                     for at in range(0, len(own), PIECE)]
        else:
            digest = hashlib.sha256(",".join(map(str, own)).encode()).hexdigest() if own else _NOTHING
            rows.append((_INNER, shard, None, slots.get(above), depth[node], None, *figures, None if above in edge else first[above], digest))
        if len(rows) >= 10_000:
            yield _batch(rows, _RANGE_ROWS)
            rows = []
    yield _batch(rows, _RANGE_ROWS)


def _batch(rows: list[tuple], layout: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(layout)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, layout)], schema=layout)


def _build_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, paths = [], []
    for batch in batches:
        ids += batch["conv_id"].to_pylist()
        paths += batch["path"].to_pylist()
    if ids:
        yield from _range_nodes(TaskContext.get().partitionId(), ids, paths)


class _Open(NamedTuple):
    """A node whose range isn't over: its number, code, and figures so far."""

    node: int
    code: bytes
    figures: list


def _merge_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge edge nodes, given in the order of ranges and slots, along the path that is open.

    Gives the node that every (shard, slot) belongs to, and each node's figures once it is
    over. Only the open path is held in memory.
    """
    path: list[_Open] = []
    rows: list[tuple] = []
    made = 0

    def close() -> None:
        node, code, (first, members, children, leaves, saved) = path.pop()
        leaves += not children
        saved += (members - 1) * int.from_bytes(code[-4:], "big")
        rows.append((None, None, node, path[-1].node if path else None, len(path), first, members, children, leaves, saved))
        if path:
            _add(path[-1].figures, [first, members, 1, leaves, saved])

    for batch in batches:
        for shard, slot, depth, code, *figures in zip(*(batch[c].to_pylist() for c in ("shard", "slot", "depth", "code", *_FIGURES))):
            if depth < len(path) and path[depth].code == code:
                _add(path[depth].figures, figures)
            else:
                while len(path) > depth:
                    close()
                path.append(_Open(made, code, figures))
                made += 1
            rows.append((shard, slot, path[depth].node, *[None] * 7))
        yield _batch(rows, _MERGED_ROWS)
        rows = []
    while path:
        close()
    yield _batch(rows, _MERGED_ROWS)


def _add(total: list, more: list) -> None:
    """Add figures; the first is a smallest id, which may be missing."""
    total[0] = min((v for v in (total[0], more[0]) if v is not None), default=None)
    for i in range(1, len(total)):
        total[i] += more[i]


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's ids, whose pieces come one after the other."""
    current, digest = None, None
    for batch in batches:
        nodes, digests = [], []
        for node, ids in zip(batch["node"].to_pylist(), batch["ends"].to_pylist()):
            if node != current:
                if digest:
                    nodes.append(current)
                    digests.append(digest.hexdigest())
                current, digest = node, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(digests, pa.string())], ["node", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, path): each conversation's turn codes in order, as one binary value."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    size = F.lpad(F.hex(F.octet_length(text)), 8, "0")
    coded = turns.select(F.col("conv_id").cast("long").alias("conv_id"),
                         F.struct("turn", F.concat(F.substring(digest, 1, 2 * CODE - 8), size).alias("code")).alias("said"))
    if conversations is not None:
        coded = coded.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    return coded.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said")).select(
        "conv_id", F.unhex(F.array_join("said.code", "")).alias("path"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the prefix tree of conversations, one for each distinct beginning.

    `turns` has conv_id, turn, role and text; `conversations` may name further ones by conv_id,
    which have no turns. Turns are ordered by `turn`, null first; equal ones in an order that
    depends on what they say. Null roles and texts count as empty. Repeated rows are repeated
    turns. Rows without a conv_id are left out. Without conversations there are no nodes.

    Per node: conv_id, the smallest of its members, which are the conversations that begin so;
    depth, its number of turns; parent_conv_id; n_convs, its members; n_children; n_leaves, the
    childless nodes below it or itself; saved_tokens, the bytes that needn't be repeated if each
    text in its subtree is stored once; ends_sha256, the digest of the ids that end here.
    """
    spark = turns.sparkSession
    paths = stored(_paths(turns, conversations), "conversation_paths")
    size = paths.agg(F.sum(F.octet_length("path") / CODE + 1)).first()[0] or 0
    ranges = max(task_count(spark), int(size // RANGE_TURNS))
    rows = stored(paths.repartitionByRange(ranges, "path", "conv_id").sortWithinPartitions("path", "conv_id")
                  .mapInArrow(_build_ranges, _ddl(_RANGE_ROWS)), "prefix_ranges")
    edges = rows.where(F.col("kind") == _EDGE).select("shard", "slot", "depth", "code", *_FIGURES)
    merged = stored(edges.repartition(1).sortWithinPartitions("shard", "slot").mapInArrow(_merge_edges, _ddl(_MERGED_ROWS)), "prefix_edges")
    places = merged.where("shard is not null").select("shard", "slot", "node")
    nodes = merged.where("shard is null").drop("shard", "slot")
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))

    ends = (rows.where(F.col("kind") == _ENDS).select("shard", "slot", F.col("depth").alias("at"), "ends").join(places, ["shard", "slot"])
            .repartition("node").sortWithinPartitions("node", "shard", "at").select("node", "ends")
            .mapInArrow(_digest_ends, "node long, ends_sha256 string"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    shared = nodes.join(above, "parent", "left").join(ends, "node", "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.lit(_NOTHING)))
    below = places.join(above.withColumnRenamed("parent", "node"), "node").select(
        "shard", F.col("slot").alias("parent_slot"), F.col("parent_conv_id").alias("found"))
    inner = rows.where(F.col("kind") == _INNER).join(below, ["shard", "parent_slot"], "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "found")).withColumnRenamed("ends", "ends_sha256")
    return shared.select(columns).unionByName(inner.select(columns))
