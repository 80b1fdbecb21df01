"""Operators on small tables built here, with answers known from the definitions
or from a brute-force NumPy computation."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cuadro.functions.columns import threshold_bands
from cuadro.operators import dedupe
from cuadro.operators.clean import CleanModel, fit_clean
from cuadro.operators.graph import connected_components
from cuadro.operators.ordering import row_index, running_total
from cuadro.operators.quantiles import exact_quantiles, order_statistics, long_values
from cuadro.sources.csv_lines import drop_header_lines, parse_lines


def test_median_and_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,), (None,)], "x double")
    q = exact_quantiles(df, ["x"], [0.25, 0.5, 0.75])["x"]
    assert q[0.5] == 3.0 and q[0.25] == 1.75 and q[0.75] == 5.5


def test_fences_after_median_fill_drop_the_outlier(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([1.0, 2.0, 4.0, 10.0, None])], "id long, x double")
    model = fit_clean(df, ["x"], keep=["id"])
    assert model.medians["x"] == 3.0
    assert (model.q1["x"], model.q3["x"]) == (2.0, 4.0)
    assert (model.lower("x"), model.upper("x")) == (-1.0, 7.0)
    kept = model.filter_outliers(model.impute(df, ["id"])).collect()
    assert sorted(r["x"] for r in kept) == [1.0, 2.0, 3.0, 4.0]


def test_all_null_column_stays_null(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "id long, x double")
    model = CleanModel(["x"])
    model.medians = {"x": exact_quantiles(df, ["x"], [0.5])["x"][0.5]}
    assert model.medians["x"] is None
    assert [r["x"] for r in model.impute(df, ["id"]).collect()] == [None, None]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_order_statistics_match_sorting_with_ties_and_a_hot_value(spark, seed):
    rng = np.random.default_rng(seed)
    values = np.concatenate([rng.integers(0, 50, 3000).astype(float), np.full(1600, 7.0), rng.normal(size=200)])
    rng.shuffle(values)
    df = spark.createDataFrame([(float(v),) for v in values], "x double").repartition(5)
    ranks = [0, 1, 17, 1234, len(values) // 2, len(values) - 1]
    # A tiny sort limit forces several narrowing rounds.
    got = order_statistics(long_values(df, ["x"]), {"x": ranks}, sort_limit=64, grid=16)
    want = np.sort(values)
    for r in ranks:
        assert got[("x", r)] == want[r]


def test_quantiles_ignore_nan_and_match_numpy(spark):
    rng = np.random.default_rng(5)
    values = rng.normal(size=999)
    rows = [(float(v),) for v in values] + [(float("nan"),), (None,)]
    q = exact_quantiles(spark.createDataFrame(rows, "x double"), ["x"], [0.1, 0.25, 0.5, 0.9])["x"]
    for p, v in q.items():
        assert math.isclose(v, float(np.quantile(values, p)), rel_tol=1e-12, abs_tol=1e-12)


def test_right_closed_bands(spark):
    df = spark.createDataFrame([(500000,), (500001,), (790000,), (790001,), (None,)], "x long")
    got = [r[0] for r in df.select(threshold_bands("x", [500000, 790000], ["Bajo", "Medio", "Alto"], "")).collect()]
    assert got == ["Bajo", "Medio", "Medio", "Alto", ""]


def test_header_lines_dropped_and_strict_parse_raises(spark):
    header = "a,b,year"
    lines = spark.createDataFrame([(header,), ("x,y,2001",), (header + "\r",), ("x,y",), ("x,y,abc",)], "line string")
    kept = drop_header_lines(lines, header)
    assert kept.count() == 3
    ok = parse_lines(lines.limit(2), ["a", "b", "year"], ["text", "text", "int"], header=header)
    assert ok.collect()[0]["year"] == 2001
    for bad in ["x,y", "x,y,abc"]:
        with pytest.raises(Exception):
            parse_lines(spark.createDataFrame([(bad,)], "line string"), ["a", "b", "year"],
                        ["text", "text", "int"]).collect()


def test_running_total_across_ranges_matches_cumsum(spark):
    rng = np.random.default_rng(3)
    keys = rng.permutation(5000)
    weights = rng.integers(1, 5, 5000)
    df = spark.createDataFrame([(int(k), int(w)) for k, w in zip(keys, weights)], "k long, w long")
    got = {r["k"]: r["running"] for r in running_total(df, ["k"], "w", rows_per_range=700).collect()}
    order = np.argsort(keys)
    want = dict(zip(keys[order].tolist(), np.cumsum(weights[order]).tolist()))
    assert got == want
    idx = sorted(r["row_index"] for r in row_index(df, ["k"], rows_per_range=900).collect())
    assert idx == list(range(5000))


def _brute_dbscan(x, w, eps, m):
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    adj = d <= eps
    core = (adj * w[None, :]).sum(1) >= m
    comp = -np.ones(len(x), dtype=int)
    for i in range(len(x)):
        if core[i] and comp[i] < 0:
            stack, comp[i] = [i], i
            while stack:
                j = stack.pop()
                for k in np.nonzero(adj[j] & core)[0]:
                    if comp[k] < 0:
                        comp[k] = i
                        stack.append(k)
    firsts = sorted({comp[i] for i in range(len(x)) if core[i]})
    number = {c: n for n, c in enumerate(firsts)}
    out = []
    for i in range(len(x)):
        if core[i]:
            out.append(number[comp[i]])
        else:
            near = [number[comp[k]] for k in np.nonzero(adj[i] & core)[0]]
            out.append(min(near) if near else -1)
    return out


def test_connected_components(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (7, 5), (5, 6), (9, 9)], "src long, dst long")
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 5: 5, 6: 5, 7: 5, 9: 9}


def test_latest_per_key_and_duplicates(spark):
    rows = [("a", 1, "x"), ("a", 3, "y"), ("a", 3, "y"), ("b", 2, None), ("b", 2, "z"), ("c", 5, "w")]
    df = spark.createDataFrame(rows, "id string, t long, v string").withColumn("t", F.timestamp_seconds("t"))
    latest = {r["id"]: r["v"] for r in dedupe.latest_per_key(df, "id", "t").collect()}
    assert latest == {"a": "y", "b": None, "c": "w"}
    dup = {r["id"]: (r["n_rows"], r["n_versions"]) for r in dedupe.duplicate_keys(df, "id", "t").collect()}
    assert dup == {"a": (3, 2), "b": (2, 2)}


def test_quantiles_when_a_bracket_stops_shrinking(spark):
    """Half of the rows share one value and the wanted rank lies at its edge."""
    from cuadro.operators.quantiles import order_statistics

    x = np.sort(np.r_[np.zeros(3000), np.arange(1.0, 3001.0)])
    values = spark.createDataFrame([("x", float(v)) for v in x], "name string, v double")
    ranks = [2999, 3000, 3001, 4500]
    found = order_statistics(values, {"x": ranks}, sort_limit=4, grid=4)
    assert [found["x", r] for r in ranks] == [x[r] for r in ranks]


def test_correlation_of_gaps_and_constants(spark):
    from cuadro.operators.profile import correlations

    rows = [(1.0, 2, 5.0), (2.0, 4, 5.0), (3.0, 7, 5.0), (None, 9, 5.0), (float("nan"), 1, 5.0), (4.0, None, None)]
    df = spark.createDataFrame(rows, "a double, b int, c double")
    got = {(r["column_a"], r["column_b"]): (r["n"], r["correlation"]) for r in correlations(df, ["a", "b", "c"]).collect()}
    assert got["a", "b"] == (3, pytest.approx(np.corrcoef([1, 2, 3], [2, 4, 7])[0, 1]))
    assert got["a", "c"] == (3, None)
    assert got["b", "c"] == (5, None)


def test_kernel_classifier_reaches_the_least_cost(spark):
    """Rings that no line parts; no small change of the weights lowers the cost."""
    from cuadro.operators.kernel import decision_values, fit_rbf_svm

    rng = np.random.default_rng(12)
    angle, label = rng.uniform(0, 2 * np.pi, 600), np.arange(600) % 3
    x = (1 + 2 * label + rng.normal(0, 0.2, 600))[:, None] * np.c_[np.cos(angle), np.sin(angle)]
    df = spark.createDataFrame([(i, *map(float, x[i]), int(label[i])) for i in range(600)], "id long, a double, b double, y int")
    model = fit_rbf_svm(df, ["a", "b"], "y", 3, gamma=0.5, n_components=60)
    z = model.mapped(x)

    def cost(weights, k):
        y = np.where(label == k, 1, -1)
        return weights[:-1] @ weights[:-1] / 2 + (np.maximum(0, 1 - y * (z @ weights)) ** 2).sum()

    for k in range(3):
        best = cost(model.weights[:, k], k)
        assert all(cost(model.weights[:, k] + rng.normal(0, 1e-3, 61), k) > best for _ in range(20))
    scored = decision_values(df, ["a", "b"], model, ["id", "y"]).toPandas()
    assert (scored["pred_index"] == scored["y"]).mean() > 0.97
