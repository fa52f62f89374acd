"""Exact top-k search by inner product in M-trees."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlens.llm.steps import stored

#: Vectors of one tree, entries of one leaf page, and queries that are searched together.
TREE, PAGE, QUERIES = 4096, 64, 256
#: Vectors for each cell of the top level, and the most cells, whose routing vectors every task holds.
CELL, CELLS = 1024, 1024
#: Components are multiplied by SCALE and rounded down, so that scores are whole numbers.
SCALE = 1024
#: Sums of whole numbers below EXACT are exact in floating point; scores are kept within LARGEST.
EXACT, LARGEST = 2.0**52, 2**63 - 1

_ASKED = "id long, vector array<long>, known long, seen long"


def whole_components(vector: str) -> Column:
    """Scaled components rounded down; null if the vector or a component is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)))


class Sphere:
    """Distances between queries and vectors that are lifted to one common length.

    With an added component sqrt(longest - |x|^2), all vectors x have the same length, so the
    nearest ones have the largest inner products with a query. ``longest`` is the largest |x|^2.
    """

    def __init__(self, longest: float, width: int) -> None:
        self.longest, self.width = longest, width

    def apart(self, points: np.ndarray, routing: np.ndarray) -> np.ndarray:
        """Distance of every point to every routing vector."""
        added = [np.sqrt(np.maximum(self.longest - (x**2).sum(axis=1), 0)) for x in (points, routing)]
        return np.sqrt(np.maximum(2 * self.longest - 2 * (points @ routing.T + np.outer(*added)), 0))

    def distance(self, query: np.ndarray, score: np.ndarray | float) -> np.ndarray:
        """Distance of a query to the vectors that have these inner products with it."""
        return np.sqrt(np.maximum(float(query @ query) + self.longest - 2 * score, 0))

    def slack(self, query: np.ndarray) -> float:
        """Bounds must fail by more than this, as distances are rounded numbers."""
        return 4 * float(np.sqrt((float(query @ query) + 2 * self.longest) * (self.width + 4) * 2.0**-50))


class MetricTree:
    """Routing vectors at the root, each with a covering radius and a leaf page whose entries
    keep their distance to the routing vector."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, sphere: Sphere) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.whole, self.sphere = ids[order], vectors[order], sphere
        self.vectors = self.whole.astype(np.float64)
        routing = self.vectors[::PAGE]
        apart = sphere.apart(self.vectors, routing)
        nearest = apart.argmin(axis=1)
        to_parent = apart[np.arange(len(apart)), nearest]
        pages = [(k, np.flatnonzero(nearest == k)) for k in range(len(routing))]
        pages = [(k, page) for k, page in pages if len(page)]
        self.pages = [(page, to_parent[page]) for _, page in pages]
        self.routing = routing[[k for k, _ in pages]]
        self.radii = np.array([far.max() for _, far in self.pages])

    def _scores(self, entries: np.ndarray, query: np.ndarray, whole: np.ndarray) -> np.ndarray:
        scores = self.vectors[entries] @ query
        if self.sphere.longest * float(query @ query) < EXACT**2:
            return scores.astype(np.int64)
        large = np.abs(scores) > LARGEST * (1 - 1e-9)
        return np.where(large, np.where(scores > 0, LARGEST, -LARGEST), self.whole[entries] @ whole)

    def search(self, whole: np.ndarray, own: int, k: int, known: int | None = None) -> list[tuple[int, int]]:
        """The k best (score, id) of other ids, equal scores by smaller id.

        Pages are visited by the least distance that any of their entries can have. A page or an
        entry is skipped if the triangle inequality puts it beyond the k-th best so far, or
        beyond ``known``, a score that k entries of other trees reach.
        """
        query = whole.astype(np.float64)
        slack = self.sphere.slack(query)
        to_routing = self.sphere.distance(query, self.routing @ query)
        least = np.maximum(to_routing - self.radii, 0)
        best: list[tuple[int, int]] = []  # a heap of (score, -id)
        floor = -LARGEST if known is None else known
        limit = np.inf if known is None else float(self.sphere.distance(query, float(known))) + slack
        for page in np.argsort(least, kind="stable"):
            if least[page] > limit:
                break
            entries, to_parent = self.pages[page]
            entries = entries[np.abs(to_routing[page] - to_parent) <= limit]
            scores = self._scores(entries, query, whole)
            for i in np.flatnonzero(scores >= floor):
                found = int(scores[i]), -int(self.ids[entries[i]])
                if -found[1] == own:
                    continue
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)
            if len(best) == k:
                floor = max(floor, best[0][0])
                limit = min(limit, float(self.sphere.distance(query, float(floor))) + slack)
        return [(score, -name) for score, name in sorted(best, reverse=True)]


def _pack(key: tuple, table: pa.Table) -> pa.Table:
    """One row with all ids and vectors of a tree."""
    vectors = table["vector"].combine_chunks().flatten().to_numpy()
    return pa.table({"at": pa.array([key[0].as_py()], pa.int64()), "ids": pa.array([table["id"].to_numpy().tobytes()], pa.binary()),
                     "vectors": pa.array([vectors.tobytes()], pa.binary())})


class Cells:
    """The top level: up to CELLS routing vectors above trees of bounded size.

    A vector belongs to the cell of the nearest routing vector. A cell of many vectors, which
    may all be equal, is dealt by id to several trees that share its covering radius.
    """

    def __init__(self, sphere: Sphere, routing: np.ndarray, trees: np.ndarray, radii: np.ndarray) -> None:
        self.sphere, self.routing, self.trees, self.radii = sphere, routing, trees, radii
        self.starts = np.cumsum(trees) - trees

    def nearest(self, query: np.ndarray, row: dict) -> list[int]:
        """One tree of the nearest cell; the id chooses among several."""
        cell = self.sphere.distance(query, self.routing @ query).argmin()
        return [int(self.starts[cell] + row["id"] % self.trees[cell])]

    def within_reach(self, query: np.ndarray, row: dict) -> list[int]:
        """The other trees whose cells may hold a vector that scores ``known`` or more."""
        least = self.sphere.distance(query, self.routing @ query) - self.radii
        known = row["known"]
        limit = np.inf if known is None else self.sphere.distance(query, float(known)) + self.sphere.slack(query)
        return [int(at) for cell in np.flatnonzero(least <= limit)
                for at in range(self.starts[cell], self.starts[cell] + self.trees[cell]) if at != row["seen"]]


def plant(rows: DataFrame, count: int, sphere: Sphere) -> tuple[DataFrame, Cells]:
    """Packed trees (at, ids, vectors) that hold all rows, and the cells above them."""
    width = sphere.width
    chosen = rows.orderBy(F.xxhash64("id"), "vector").limit(min(CELLS, -(-count // CELL))).collect()
    routing = np.array([r["vector"] for r in chosen], dtype=np.float64)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch["vector"].flatten().to_numpy().reshape(-1, width)
            apart = sphere.apart(vectors.astype(np.float64), routing)
            yield pa.RecordBatch.from_arrays([batch["id"], batch["vector"], pa.array(apart.argmin(axis=1), pa.int64()),
                                              pa.array(apart.min(axis=1), pa.float64())], ["id", "vector", "cell", "far"])

    dealt = stored(rows.mapInArrow(assign, "id long, vector array<long>, cell long, far double"), "cells")
    sizes = dealt.groupBy("cell").agg(F.ceil(F.count("*") / TREE).alias("trees"), F.max("far").alias("radius"))
    # at most one row for each routing vector
    found = sorted(tuple(r) for r in sizes.collect())
    used, trees, radii = (np.array(column) for column in zip(*found))
    cells = Cells(sphere, routing[used], trees, radii)
    starts = rows.sparkSession.createDataFrame(
        list(zip(used.tolist(), trees.tolist(), cells.starts.tolist())), "cell long, trees long, start long")
    at = F.col("start") + F.pmod(F.xxhash64("id"), F.col("trees"))
    packed = (dealt.join(F.broadcast(starts), "cell").select("id", "vector", at.alias("at"))
              .groupBy("at").applyInArrow(_pack, "at long, ids binary, vectors binary"))
    return packed, cells


def routed(queries: DataFrame, choose: Callable[[np.ndarray, dict], list[int]]) -> DataFrame:
    """Queries with ``at``, one row for each tree that ``choose`` sends them to."""
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trees = [choose(np.array(row["vector"], dtype=np.float64), row) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(trees, pa.list_(pa.int64()))], [*batch.schema.names, "trees"])

    return queries.mapInArrow(route, f"{_ASKED}, trees array<long>").select("*", F.explode("trees").alias("at")).drop("trees")


def _searched(trees: DataFrame, asked: DataFrame, count: int, sphere: Sphere, k: int) -> DataFrame:
    """(query_id, id, score, at): the k best of each tree that a query was sent to."""
    block = F.pmod(F.xxhash64("id"), F.lit(max(1, -(-count // QUERIES))))
    blocks = asked.groupBy("at", block.alias("block")).agg(F.collect_list(F.struct("id", "vector", "known")).alias("asked"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, tree = None, None
        for batch in batches:
            for row in range(batch.num_rows):
                if batch["at"][row].as_py() != at:
                    at, ids = batch["at"][row].as_py(), np.frombuffer(batch["ids"][row].as_py(), np.int64)
                    tree = MetricTree(ids, np.frombuffer(batch["vectors"][row].as_py(), np.int64).reshape(len(ids), -1), sphere)
                found = [(q["id"], i, s, at) for q in batch["asked"][row].as_py()
                         for s, i in tree.search(np.array(q["vector"], dtype=np.int64), q["id"], k, q["known"])]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else [()] * 4)],
                                                 ["query_id", "id", "score", "at"])

    # both sides grow with the tables, though their estimated sizes are small: neither may be broadcast
    return (trees.join(blocks.drop("block").hint("merge"), "at")
            .mapInArrow(search, "query_id long, id long, score long, at long"))


def top_by_inner_product(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, id, score): each query's k best candidates with another id.

    Both tables have id and vector (whole numbers). Scores are exact; equal ones rank by
    smaller id, and those beyond 64 bits count as the largest or smallest number of 64 bits.
    Rows with a null id or vector take no part; shorter vectors count as filled up with zeros.
    Of queries with the same id, the one with the smallest vector is asked; candidates that
    share an id are all ranked. Empty tables give no rows.

    A query is first searched in one tree of its nearest cell. Its k-th score there then rules
    out the cells that can't hold a better one, and the rest of the trees are searched.
    """
    candidates = stored(candidates.where("id is not null and vector is not null").select("id", "vector"), "vectors")
    queries = stored(queries.where("id is not null and vector is not null").groupBy("id").agg(F.min("vector").alias("vector")), "queries")
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    n, width, longest = candidates.agg(F.count("*"), F.max(F.size("vector")), F.max(length)).first()
    asked, query_width = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    result = "query_id long, rank int, id long, score long"
    if not n or not asked:
        return candidates.sparkSession.createDataFrame([], result)
    width = max(width, query_width, 1)
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))).alias("vector")
    sphere = Sphere(longest, width)
    trees, cells = plant(candidates.select("id", filled), n, sphere)
    queries = queries.select("id", filled)

    unknown = F.lit(None).cast("long")
    fresh = queries.select("*", unknown.alias("known"), unknown.alias("seen"))
    first = stored(_searched(trees, routed(fresh, cells.nearest), asked, sphere, k), "nearest")
    known = first.groupBy(F.col("query_id").alias("id")).agg(
        F.when(F.count("*") >= k, F.min("score")).alias("known"), F.max("at").alias("seen"))
    informed = queries.join(known.hint("merge"), "id", "left").select("id", "vector", "known", "seen")
    others = _searched(trees, routed(informed, cells.within_reach), asked, sphere, k)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return first.unionByName(others).withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten embeddings most similar to every hundredth one."""
    embeddings = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select(
        F.col("vec_id").cast("long").alias("id"), whole_components("embedding").alias("vector"))
    found = top_by_inner_product(embeddings.where("id % 100 = 0"), embeddings)
    return found.withColumnRenamed("id", "vec_id")
