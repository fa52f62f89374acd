"""Group near-duplicate documents by a chosen-path similarity join of shingle sets."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlens.llm.components import connected_components
from offerlens.llm.steps import stored, task_count
from offerlens.llm.words import shingles, slices, split_words, text_buffer

#: Documents are linked if 100 * shared shingles >= PERCENT * all their shingles.
PERCENT = 80
#: Independent trees. A linked pair stays together at a tree's root branch with probability 0.8
#: or more, so one tree finds it in a small node that often, and eight miss 0.2^8 = 3 in a million.
#: Below large nodes a tree misses 0.214 of the pairs at exactly 0.8, and eight 4 in a million.
TREES = 8
#: Branches of a large root node; so many that hardly any pair in it is lost further down.
BRANCHES = 8
#: Further minwise values of each tree, from which its large nodes choose their branches.
DEEPER = 64
#: Nodes of up to so many documents are compared exhaustively.
NODE = 1024
#: A large node isn't branched if its documents have so many percent of their minwise values in
#: common with its most typical ones: branches would hardly be smaller, and multiply its rows.
#: Nor is one of up to BRANCHES blocks, whose rows branches would multiply more than blocks do.
ALIKE = 50
#: Documents of a node by which its most typical minwise values are told.
TYPICAL = 256
#: Levels after which a node that is still large isn't branched either.
LEVELS = 12
#: Documents, and bytes of their sets, that are held while the rest of a large node passes by.
BLOCK, BLOCK_BYTES = 1024, 1 << 25
#: Documents of a large node that pass by in one task.
PASSING = 16_384

_FACTORS = np.random.default_rng(11).integers(
    1, 1 << 63, (TREES, 1 + DEEPER), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    data, bounds = text_buffer(column)
    for a, b in slices(bounds):
        runs, first = shingles(split_words(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a]), words)
        for i in range(b - a):
            yield np.unique(runs[first[i] : first[i + 1]])


def _summaries(words: int) -> Callable:
    """Per document: set size, a digest of the set, and its minwise value for each tree's root."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, minima = [], [], []
            for own in shingle_sets(batch["text"], words):
                sizes.append(len(own))
                digests.append(hashlib.blake2b(own, digest_size=16).digest())
                minima.append([int((own * f).min() >> np.uint64(32)) for f in _FACTORS[:, 0]] if len(own) else [])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(minima, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "digest", "minima"])
    return run


def _deeper_values(documents: DataFrame, members: DataFrame, words: int) -> DataFrame:
    """(doc_id, tree, minima): the further minwise values for each tree of `members` (doc_id, tree)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, trees, minima = [], [], []
            for doc, among, own in zip(batch["doc_id"].to_pylist(), batch["trees"].to_pylist(),
                                       shingle_sets(batch["text"], words)):
                for tree in among:
                    parts = [np.multiply.outer(_FACTORS[tree, 1:], own[at : at + 4096]).min(axis=1)
                             for at in range(0, len(own), 4096)]
                    ids.append(doc)
                    trees.append(tree)
                    minima.append((np.min(parts, axis=0) >> np.uint64(33)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(trees, pa.int32()), pa.array(minima, pa.list_(pa.int32()))],
                ["doc_id", "tree", "minima"])

    trees = members.groupBy("doc_id").agg(F.collect_set("tree").alias("trees"))
    return documents.join(trees, "doc_id").select("doc_id", "trees", "text").mapInArrow(
        run, "doc_id long, tree int, minima array<int>")


def _typical_documents(parents: DataFrame) -> DataFrame:
    """(node, pivot, alike): a node's most typical document, and how many percent of their
    minwise values its documents have in common with the most frequent ones."""
    order = Window.partitionBy("node").orderBy(F.xxhash64("doc_id"), "doc_id")
    some = parents.select("node", "doc_id", "minima").withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= TYPICAL)
    frequent = (some.select("node", F.posexplode("minima").alias("place", "value"))
                .groupBy("node", "place").agg(F.mode("value", True).alias("value"))
                .groupBy("node").agg(F.sort_array(F.collect_list(F.struct("place", "value")))["value"].alias("frequent")))
    equal = F.size(F.filter(F.zip_with("minima", "frequent", lambda x, y: x == y), lambda same: same))
    return parents.join(frequent, "node").groupBy("node").agg(
        F.max_by("doc_id", F.struct(equal, "doc_id")).alias("pivot"), (F.avg(equal) * 100 / DEEPER).alias("alike"))


def _small_nodes(sets: DataFrame, documents: DataFrame, words: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Branch all sets until their nodes are small: (node, doc_id) of the small nodes with two
    documents or more, and (node, doc_id, pivot) of large nodes that aren't branched.

    A large node has 120 / percent branches on average, more than 100 / percent, so that a pair
    at the least linked similarity shares more than one branch a level and doesn't die out,
    however long its path.
    """
    frontier = sets.select("doc_id", F.posexplode("minima").alias("tree", "_value")).select(
        F.xxhash64("tree", "_value").alias("node"), "tree", "doc_id")
    small, alike = [], []
    for level in range(LEVELS):
        frontier = stored(frontier, "join_frontier")
        # two sums of independent hashes tell nodes apart; one alone is too narrow for millions of pairs
        members = F.struct(F.sum(F.xxhash64("doc_id") % (1 << 40)).alias("a"),
                           F.sum(F.xxhash64("doc_id", F.lit(1)) % (1 << 40)).alias("b"))
        counts = stored(frontier.groupBy("node").agg(
            F.count("*").alias("n"), members.alias("members")).where("n > 1"), "join_nodes")
        # several trees often gather the same documents; one such node is enough
        once = counts.groupBy("n", "members").agg(F.min("node").alias("node"))
        small.append(frontier.join(stored(once.where(F.col("n") <= NODE).select("node"), "join_small"), "node"))
        large = stored(counts.where(F.col("n") > NODE).select("node"), "join_large")
        if large.isEmpty():
            break
        parents = stored(frontier.join(large, "node"), "join_parents")
        if level == 0:
            deeper = stored(_deeper_values(documents, parents, words), "join_minima")
        parents = stored(parents.join(deeper, ["doc_id", "tree"]), "join_parents")
        done = _typical_documents(parents).join(counts, "node")
        if level < LEVELS - 1:
            done = done.where((F.col("alike") >= ALIKE) | (F.col("n") <= BRANCHES * BLOCK))
        done = stored(done.select("node", "pivot", "n", "members"), "join_alike_nodes")
        alone = done.groupBy("n", "members").agg(F.min(F.struct("node", "pivot")).alias("one"))
        alike.append(frontier.join(alone.select("one.node", "one.pivot"), "node"))
        thousandths = 120_000 // percent
        more = F.when(F.pmod(F.xxhash64("node"), F.lit(1000)) < thousandths % 1000, 1).otherwise(0)
        branches = F.lit(BRANCHES) if level == 0 else F.lit(thousandths // 1000) + more
        value = F.expr(f"minima[(pmod(xxhash64(node, tree), {DEEPER}) + branch) % {DEEPER}]")
        frontier = parents.join(done, "node", "left_anti").withColumn(
            "branch", F.explode(F.sequence(F.lit(1), branches))).select(
            F.xxhash64("node", "branch", value).alias("node"), "tree", "doc_id")
    return (_union(small).select("node", "doc_id"),
            _union(alike or [frontier.limit(0).withColumn("pivot", F.col("doc_id"))]).select("node", "doc_id", "pivot"))


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.union(part)
    return whole


def node_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set of a node, the first set that it is connected with by links in the node."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    owner, tokens = np.repeat(np.arange(n), sizes), np.concatenate(sets)
    _, column, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    shared = counts[column] > 1
    place = np.cumsum(counts > 1) - 1
    owner, column = owner[shared], place[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common, width = np.zeros((n, n), dtype=np.float32), 4096
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (at, at + width))
        part = np.zeros((n, width), dtype=np.float32)
        part[owner[a:b], column[a:b] - at] = 1
        common += part @ part.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
    np.fill_diagonal(linked, True)
    label = np.arange(n)
    while True:
        lower = np.where(linked, label, n).min(axis=1)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def _compare_nodes(percent: int) -> Callable:
    """Links of neighbouring rows of one node. Rows come sorted by node."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, ids, sets = None, [], []

        def links() -> pa.RecordBatch:
            label = node_links(sets, percent) if len(sets) > 1 else np.arange(len(sets))
            docs = np.array(ids, dtype=np.int64)
            moved = label != np.arange(len(label))
            return pa.RecordBatch.from_arrays([pa.array(docs[moved]), pa.array(docs[label[moved]])], ["a", "b"])

        for batch in batches:
            for own, doc, tokens in zip(batch["node"].to_pylist(), batch["doc_id"].to_pylist(), batch["tokens"]):
                if own != node:
                    if len(ids) > 1:
                        yield links()
                    node, ids, sets = own, [], []
                ids.append(doc)
                sets.append(np.frombuffer(tokens.as_buffer(), dtype=np.uint64))
        if len(ids) > 1:
            yield links()
    return run


def _with_sets(documents: DataFrame, members: DataFrame, words: int) -> DataFrame:
    """(node, doc_id, tokens) with the full shingle set of each member."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = pa.array([own.tobytes() for own in shingle_sets(batch["text"], words)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["nodes"], tokens], ["doc_id", "nodes", "tokens"])

    nodes = members.groupBy("doc_id").agg(F.collect_set("node").alias("nodes"))
    return documents.select("doc_id", "text").join(nodes, "doc_id").select("doc_id", "nodes", "text").mapInArrow(
        run, "doc_id long, nodes array<long>, tokens binary").select(
        F.explode("nodes").alias("node"), "doc_id", "tokens")


def _large_node_links(rows: DataFrame, pivots: DataFrame, percent: int) -> DataFrame:
    """Links in large nodes by which all of their linked documents are connected.

    `rows` has node, doc_id and tokens, `pivots` node and pivot. All documents are compared with
    the pivot. Those not linked with it are then compared with the whole node, in blocks that
    the node's documents pass by. So no link between two components is missed, and links within
    the pivot's component cost nothing.
    """
    rows = stored(rows, "join_alike")
    pivot = rows.join(pivots.select("node", F.col("pivot").alias("doc_id")), ["node", "doc_id"]).select(
        "node", F.col("doc_id").alias("b"), F.col("tokens").alias("others"))
    compared = stored(_linked(rows.join(stored(pivot, "join_pivots"), "node"), percent), "join_compared")
    apart = compared.where("not linked").select("node", F.col("a").alias("doc_id"), F.lit(True).alias("apart"))
    rows = stored(rows.join(apart, ["node", "doc_id"], "left"), "join_apart")
    sizes = rows.groupBy("node").agg(
        F.ceil(F.count("*") / PASSING).alias("parts"),
        F.greatest(F.ceil(F.count("apart") / BLOCK), F.ceil(F.sum(F.when(F.col("apart"), F.octet_length("tokens"))) / BLOCK_BYTES)).alias("blocks"))
    rows = rows.join(stored(sizes.where("blocks > 0"), "join_sizes"), "node")
    own = {c: F.pmod(F.xxhash64("doc_id", F.lit(c)), F.col(f"{c}s")) for c in ("part", "block")}
    every = {c: F.sequence(F.lit(0).cast("long"), F.col(f"{c}s") - 1) for c in ("part", "block")}
    held = F.when(F.col("apart"), F.transform(every["part"], lambda part: F.struct(
        own["block"].alias("block"), part.alias("part"), F.lit(0).alias("passing"))))
    passing = F.transform(every["block"], lambda block: F.struct(
        block.alias("block"), own["part"].alias("part"), F.lit(1).alias("passing")))
    place = ["node", "block", "part"]
    rest = (rows.select("node", "doc_id", "tokens", F.inline(F.concat(F.coalesce(held, F.array()), passing)))
            .repartition(task_count(rows.sparkSession), *place).sortWithinPartitions(*place, "passing")
            .mapInArrow(_pass_blocks(percent), "a long, b long"))
    return compared.where("linked").select("a", "b").union(rest)


class _Block:
    """Shingle sets that others are compared with, and which of them are known to be connected."""

    def __init__(self, ids: list[int], sets: list[np.ndarray]):
        self.ids, self.sizes, self.label = ids, np.array([len(s) for s in sets]), np.arange(len(sets))
        tokens = np.concatenate(sets)
        order = np.argsort(tokens, kind="stable")
        self.tokens, self.owner = tokens[order], np.repeat(np.arange(len(sets)), self.sizes)[order]

    def connect(self, doc: int, tokens: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
        """Links of a document with one of each connected group of the block that it is linked with."""
        low, high = (np.searchsorted(self.tokens, tokens, side=side) for side in ("left", "right"))
        n = high - low
        at = np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)
        common = np.bincount(self.owner[at], minlength=len(self.ids))
        linked = np.flatnonzero(100 * common >= percent * (self.sizes + len(tokens) - common))
        groups = np.unique(self.label[linked])
        for group in groups:
            if self.ids[group] != doc:
                yield doc, self.ids[group]
        if len(groups) > 1:
            self.label[np.isin(self.label, groups)] = groups[0]


def _pass_blocks(percent: int) -> Callable:
    """Links between blocks and the documents that follow them. Rows come sorted by block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, ids, sets, block = None, [], [], None
        for batch in batches:
            found = []
            for *own, passing, doc, tokens in zip(*(batch[c].to_pylist() for c in ("node", "block", "part", "passing", "doc_id")), batch["tokens"]):
                if own != place:
                    place, ids, sets, block = own, [], [], None
                tokens = np.frombuffer(tokens.as_buffer(), dtype=np.uint64)
                if not passing:
                    ids.append(doc)
                    sets.append(tokens)
                elif sets or block:
                    if block is None:
                        block, sets = _Block(ids, sets), []
                    found += block.connect(doc, tokens, percent)
            a, b = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
    return run


def _linked(pairs: DataFrame, percent: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch["tokens"], batch["others"]):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y))
                common = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * common >= percent * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([batch["node"], batch["doc_id"], batch["b"], pa.array(linked, pa.bool_())],
                                             ["node", "a", "b", "linked"])
    return pairs.select("node", "doc_id", "b", "tokens", "others").mapInArrow(
        run, "node long, a long, b long, linked boolean")


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = PERCENT) -> DataFrame:
    """Per row of `documents` (doc_id, text): doc_id, n_shingles, component_id, kept.

    Words are split at white space, A-Z counting as a-z. A document's set holds its distinct
    runs of `words` words, or its whole sequence if it has fewer. Documents are linked if they
    share at least `percent` percent of their shingles; component_id is the smallest doc_id
    that links lead to, and kept marks that document. Null and empty texts have an empty set
    and are linked with nothing. Equal sets are one set in the join, so large groups of copies
    cost no comparisons. Other columns aren't read; doc_id must be a whole number.

    Links are found by trees: a node's documents branch by a minwise shingle, small nodes are
    compared exhaustively on the full sets, and independent trees are added up to the recall
    that TREES states.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    summaries = stored(documents.mapInArrow(
        _summaries(words), "doc_id long, n_shingles long, digest binary, minima array<long>"), "join_summaries")
    sets = stored(summaries.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.first("minima").alias("minima")).where("doc_id is not null"), "join_sets")
    small, large = _small_nodes(sets, documents, words, percent)
    tasks = task_count(documents.sparkSession)
    links = (_with_sets(documents, small, words).repartition(tasks, "node").sortWithinPartitions("node")
             .mapInArrow(_compare_nodes(percent), "a long, b long"))
    if not large.isEmpty():
        large = stored(large, "join_large_nodes")
        pivots = large.select("node", "pivot").distinct()
        links = links.union(_large_node_links(_with_sets(documents, large, words), pivots, percent))
    labels = connected_components(links)
    groups = stored(sets.join(labels, sets["doc_id"] == labels["id"], "left").select(
        "digest", F.coalesce("component", "doc_id").alias("component")), "join_groups")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id"))
    return summaries.select("doc_id", "n_shingles", "digest").join(groups, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def without_near_duplicates(documents: DataFrame, words: int = 5, percent: int = PERCENT) -> DataFrame:
    """One document of each group of near duplicates, with all its columns."""
    kept = near_duplicates(documents, words, percent).where("kept").select("doc_id")
    return documents.join(kept, "doc_id", "left_semi").select(documents.columns)


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by sets of four-word shingles."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), words=4)
