"""Approximate nearest neighbours by a forest of hash prefixes.

Vectors are spread over shards of bounded size.  In each shard every tree holds
the shard's vectors as a sorted array of long hash strings, one bit for each
random hyperplane.  A query descends each array to the longest prefix it shares
with a stored string, then ascends all trees together, one bit at a time, until
enough candidates share its prefixes; those are scored exactly.  A shard's
recall depends on its own size alone, not on how many shards there are.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuadro.session import ship_package

TREES = 32
BITS = 24
SHARD_ROWS = 16_384
QUERY_ROWS = 1024
#: Share of a shard that a query's prefixes must cover before it stops to ascend.
CANDIDATES = 0.6


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(vec_id, vector) without vectors that are null, all zero, or hold null or
    non-finite components."""
    vector = F.col(vector_col).cast("array<double>")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), vector.alias("vector")).where(
        F.col("vec_id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))


class PrefixForest:
    """Sorted arrays of hash strings over the rows of one shard."""

    def __init__(self, rows: np.ndarray, longest: float, trees: int, bits: int, seed: int):
        # An added component gives all rows one length, so that the largest
        # inner product is the smallest angle.
        rest = np.sqrt(np.maximum(longest ** 2 - (rows ** 2).sum(1), 0))
        self.planes = np.random.default_rng(seed).standard_normal((trees, rows.shape[1] + 1, bits))
        self.bits, self.trees = bits, trees
        hashes = self.strings(np.c_[rows, rest])
        self.order = np.argsort(hashes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(hashes, self.order, axis=1)

    def strings(self, rows: np.ndarray) -> np.ndarray:
        weights = 1 << np.arange(self.bits - 1, -1, -1, dtype=np.int64)
        return np.stack([(rows @ plane > 0) @ weights for plane in self.planes])

    def candidates(self, queries: np.ndarray, enough: np.ndarray):
        """For each query the rows that share its longest prefixes, at least as
        many as ``enough`` says for it (or all rows)."""
        hashes = self.strings(np.c_[queries, np.zeros(len(queries))])
        bounds = np.empty((self.bits + 1, 2, self.trees, len(queries)), np.int64)
        for depth in range(self.bits + 1):
            low = hashes >> depth << depth
            for tree in range(self.trees):
                bounds[depth, 0, tree] = np.searchsorted(self.sorted[tree], low[tree])
                bounds[depth, 1, tree] = np.searchsorted(self.sorted[tree], low[tree] + (1 << depth))
        covered = (bounds[:, 1] - bounds[:, 0]).sum(axis=1)
        for q, least in enumerate(np.minimum(enough, self.order.shape[1])):
            hit = np.zeros(self.order.shape[1], bool)
            for depth in range(int(np.argmax(covered[:, q] >= least)), self.bits + 1):
                for tree in range(self.trees):
                    hit[self.order[tree, bounds[depth, 0, tree, q]:bounds[depth, 1, tree, q]]] = True
                if np.count_nonzero(hit) >= least:
                    break
            yield np.flatnonzero(hit)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id",
            vector_col: str = "embedding", trees: int = TREES, bits: int = BITS, shard_rows: int = SHARD_ROWS,
            query_rows: int = QUERY_ROWS, share: float = CANDIDATES, seed: int = 11) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query its ``k`` rows of
    ``vectors`` with the largest inner product found, other than its own id;
    ties go to the smaller id.

    Vectors that are null, zero or not finite, or have no id, take no part, nor
    do those of another width than the query's.  Ids that repeat in ``vectors``
    count as rows of their own."""
    ship_package(vectors.sparkSession)
    stored, asked = usable(vectors, id_col, vector_col), usable(queries, id_col, vector_col)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    n, longest = stored.agg(F.count("*"), F.max(length)).first()
    shards = max(1, math.ceil(n / shard_rows))
    blocks = max(1, math.ceil(asked.count() / query_rows))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    part = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    left = stored.select(part(shards).alias("shard"), every(blocks).alias("block"), "vec_id", "vector")
    right = asked.select(every(shards).alias("shard"), part(blocks).alias("block"), "vec_id", "vector")

    def search(rows: pa.Table, wanted: pa.Table) -> pa.Table:
        out = []
        widths = {len(v) for v in wanted.column("vector").to_pylist()}
        for width in widths:
            (ids, x), (query_ids, q) = (_of_width(t, width) for t in (rows, wanted))
            if not len(ids):
                continue
            forest = PrefixForest(x, longest, trees, bits, seed)
            own = np.array([np.count_nonzero(ids == i) for i in query_ids])
            for query_id, vector, hit in zip(query_ids, q, forest.candidates(q, math.ceil(share * len(ids)) + k + own)):
                hit = hit[ids[hit] != query_id]
                scores = x[hit] @ vector
                if len(hit) > k:
                    near = scores >= np.partition(scores, -k)[-k]
                    hit, scores = hit[near], scores[near]
                best = np.lexsort((ids[hit], -scores))[:k]
                out.append((np.full(len(best), query_id), ids[hit[best]], scores[best]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, np.int64)] * 2 + [np.empty(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    found = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInArrow(
        search, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _of_width(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    vectors = table.column("vector").to_pylist()
    keep = [i for i, v in enumerate(vectors) if len(v) == width]
    return np.asarray(table.column("vec_id"))[keep], np.array([vectors[i] for i in keep]).reshape(-1, width)
