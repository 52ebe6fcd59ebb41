"""Exact top-k search by inner product: a ball tree per shard, searched by branch and bound.

Vectors are dealt into shards, each with its own ball tree.  A query first
searches one shard; the score of its k-th best hit there is a bar that the
other shards, searched in parallel, start from.  Inside a tree, nodes are
visited in the order of their upper bound (centre times query plus radius
times query length) and left out when that bound is below the bar.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelforge.llm.tables import store

LEAF_VECTORS = 256
SHARD_VECTORS = 10_000
BLOCK_QUERIES = 10_000


def quantised(vector: Column, scale: float = 64.0) -> Column:
    """floor(scale * x) of each component as longs; null where the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


class BallTree:
    """Vectors halved again and again along the line between two far points; ``order`` lists rows leaf by leaf."""

    def __init__(self, vectors: np.ndarray, leaf: int = LEAF_VECTORS):
        self.order = np.arange(len(vectors))
        self.root = self._build(vectors, 0, len(vectors), leaf)

    def _build(self, vectors: np.ndarray, start: int, end: int, leaf: int) -> tuple:
        own = vectors[self.order[start:end]]
        centre = own.mean(axis=0)
        far = ((own - centre) ** 2).sum(axis=1)
        radius = float(np.sqrt(far.max()))
        if end - start <= leaf or radius == 0.0:
            return centre, radius, start, end, ()
        a = own[far.argmax()]
        b = own[((own - a) ** 2).sum(axis=1).argmax()]
        middle = (end - start) // 2
        self.order[start:end] = self.order[start:end][np.argpartition(own @ (b - a), middle)]
        halves = (start, start + middle), (start + middle, end)
        return centre, radius, start, end, tuple(self._build(vectors, i, j, leaf) for i, j in halves)


class Search:
    """The best ``k`` of one shard for a block of queries.

    ``bar`` holds each query's k-th best score so far, from this shard or an
    earlier one; only vectors that reach it can still count.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.tree = BallTree(vectors.astype(np.float64))
        self.ids, self.vectors, self.k = ids[self.tree.order], vectors[self.tree.order], k
        # Sums of products stay exact in doubles up to 2**53, and then run several times as fast as in integers.
        self.largest = float(np.abs(vectors).max(initial=0)) * max(1, vectors.shape[1])

    def __call__(self, query_ids: np.ndarray, queries: np.ndarray, bar: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        exact = self.largest * float(np.abs(queries).max(initial=0)) < 2**53
        kind = np.float64 if exact else np.int64
        self.query_ids, self.queries, self.bar = query_ids, queries.astype(kind), bar.copy()
        self.points = self.vectors.astype(kind)
        self.lengths = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
        self.best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in query_ids]
        self._visit(self.tree.root, np.arange(len(query_ids)))
        return self.best

    def _bound(self, node: tuple, active: np.ndarray) -> np.ndarray:
        bound = self.queries[active].astype(np.float64) @ node[0] + self.lengths[active] * node[1]
        return bound + 1e-9 * np.abs(bound) + 1e-6  # rounding must not hide a tie

    def _visit(self, node: tuple, active: np.ndarray) -> None:
        active = active[self._bound(node, active) >= self.bar[active]]
        if not len(active):
            return
        _, _, start, end, parts = node
        if parts:
            bounds = [self._bound(part, active) for part in parts]
            first = bounds[0] >= bounds[1]
            # Each query goes first to the half that promises it more.
            for part, group in ((0, active[first]), (1, active[~first]), (1, active[first]), (0, active[~first])):
                self._visit(parts[part], group)
            return
        scores = self.queries[active] @ self.points[start:end].T
        ids = self.ids[start:end]
        for i, own in zip(active, scores, strict=True):
            hits = np.flatnonzero((own >= self.bar[i]) & (ids != self.query_ids[i]))
            if len(hits):
                self._keep(i, ids[hits], own[hits].astype(np.int64))

    def _keep(self, i: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.best[i][0], ids]), np.concatenate([self.best[i][1], scores])
        order = np.lexsort((ids, -scores))[: self.k]
        self.best[i] = ids[order], scores[order]
        if len(order) == self.k:
            self.bar[i] = max(self.bar[i], scores[order[-1]])


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: ``query_id, rank, vec_id, score``.

    Both tables hold ``vec_id`` and ``vector`` (longs).  A query never finds
    its own id; equal scores go to the smaller id; a query with fewer than
    ``k`` candidates gets them all.  Rows with a null id or vector take no
    part, and repeated ids count once.  Vectors of unequal length are
    compared as if the shorter one ended in zeros.
    """
    named = [x.select("vec_id", "vector").where("vec_id is not null and vector is not null") for x in (vectors, queries)]
    points, asked = (store(x.dropDuplicates(["vec_id"]), n) for x, n in zip(named, ("vectors", "queries"), strict=True))
    shards = 1 + points.count() // SHARD_VECTORS
    blocks = 1 + asked.count() // BLOCK_QUERIES
    points = points.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)))
    asked = asked.withColumn("first", F.pmod(F.col("block"), F.lit(shards))).withColumn("bar", F.lit(None).cast("long"))

    first = store(_search(points, asked.withColumn("shard", F.col("first")), k), "first_hits")
    if shards > 1:
        bars = first.groupBy("query_id").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("kth"))
        asked = asked.drop("bar").join(bars.where(F.col("n") == k), F.col("vec_id") == F.col("query_id"), "left")
        others = F.array_remove(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")), F.col("first"))
        rest = asked.select("vec_id", "vector", "block", F.col("kth").alias("bar"), F.explode(others).alias("shard"))
        first = first.unionByName(_search(points, rest, k))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = first.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def _search(points: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """Hits of every query in the shard it names, one task for each shard and block of queries."""

    def matrix(rows: list, width: int) -> np.ndarray:
        out = np.zeros((len(rows), width), np.int64)
        for i, row in enumerate(rows):
            out[i, : len(row)] = row
        return out

    def search(own: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if own.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        width = max(map(len, [*own["vector"], *queries["vector"]]))
        shard = Search(own["vec_id"].to_numpy(), matrix(own["vector"], width), k)
        bar = queries["bar"].to_numpy(dtype=np.float64, na_value=-np.inf)
        ids = queries["vec_id"].to_numpy()
        best = shard(ids, matrix(queries["vector"], width), bar)
        found = [len(x) for x, _ in best]
        return pd.DataFrame(
            {"query_id": np.repeat(ids, found), "vec_id": np.concatenate([x for x, _ in best]), "score": np.concatenate([x for _, x in best])}
        )

    blocks = asked.select(F.col("shard").alias("to"), F.col("block").alias("from")).distinct()
    left = points.join(blocks, F.col("shard") == F.col("to")).groupBy("to", "from")
    right = asked.select("vec_id", "vector", "bar", "shard", "block").groupBy("shard", "block")
    return left.cogroup(right).applyInPandas(search, "query_id long, vec_id long, score long")
