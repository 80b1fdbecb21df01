"""Neighbours found by the forest against exact search."""

from __future__ import annotations

import os

import numpy as np

from cuadro.llm import forest, jobs

VECTORS = "vec_id bigint, embedding array<float>, label int"


def exact(ids, x, query_ids, q, k=20):
    out = {}
    for query, vector in zip(query_ids, q):
        scores = x @ vector
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:k]
        out[query] = [(int(ids[i]), scores[i]) for i in order]
    return out


def test_recall_on_stored_vectors(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    rows = spark.read.parquet(f"{root}/embeddings.parquet").where("embedding IS NOT NULL").collect()
    ids, x = np.array([r["vec_id"] for r in rows]), np.array([r["embedding"] for r in rows], float)
    want = exact(ids, x, ids[ids % 20 == 0], x[ids % 20 == 0])
    got = {}
    for r in jobs.nearest_vectors(spark, root).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    recall = np.mean([len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / len(want[q]) for q in want])
    print("recall", recall)
    assert recall >= 0.93
    assert all(len(found) == 20 and found == sorted(found, key=lambda f: (-f[1], f[0])) for found in got.values())


def test_many_shards_and_lengths(spark):
    draw = np.random.default_rng(2)
    x = draw.normal(size=(3000, 16)) * draw.uniform(0.2, 3, (3000, 1))
    df = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], VECTORS)
    found = forest.nearest(df, df.where("vec_id % 20 = 0"), k=10, shard_rows=700, query_rows=40)
    got = {}
    for r in found.collect():
        got.setdefault(r["query_id"], set()).add(r["vec_id"])
    x = x.astype(np.float32).astype(float)
    want = exact(np.arange(3000), x, np.arange(0, 3000, 20), x[::20], 10)
    assert np.mean([len(got[q] & {i for i, _ in want[q]}) / 10 for q in want]) > 0.93


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [1.0, 0.0], 1), (3, [0.0, 0.0], 1), (4, None, 1), (5, [nan, 1.0], 1),
            (6, [inf, 1.0], 1), (7, [None, 1.0], 1), (8, [], 1), (None, [1.0, 1.0], 1), (9, [1.0, 2.0, 3.0], 1),
            (10, [-1.0, 0.5], None), (1, [1.0, 0.0], 1)]
    df = spark.createDataFrame(rows, VECTORS).selectExpr("*", "1 AS shard", "'x' AS vector")
    found = forest.nearest(df, df.where("vec_id IN (0, 3, 4, 9)"), k=5).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 1.0), (0, 2, 1, 1.0), (0, 3, 2, 1.0), (0, 4, 10, -1.0)]
    assert forest.nearest(df.limit(0), df).count() == 0 and forest.nearest(df, df.limit(0)).count() == 0
