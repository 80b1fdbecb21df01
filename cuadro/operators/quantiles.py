"""Exact and approximate quantiles of many columns at once.

Exact quantiles use linear interpolation between order statistics: for the
sorted non-missing values v0 ... v(m-1) of a column, the quantile p sits at
position (m - 1) * p.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group
in one task.  Here the order statistics are found by narrowing instead: an
approximate-quantile pass brackets each wanted rank between two values, an
exact count verifies the bracket, and the pass repeats on the rows inside the
bracket until it holds few distinct values; those arrive as (value, count)
pairs, aggregated in the executors.  Every pass is a distributed aggregate, so
no task ever holds a whole column, and a value shared by a third of the rows
costs one pair.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadro.operators.ordering import running_total

GRID = 256
ACCURACY = 20_000
SORT_LIMIT = 4096


def long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(name, v) for every non-missing value; NaN counts as missing."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("v")) for c in cols
    ])).alias("kv")).select("kv.name", "kv.v")
    return stacked.where(F.col("v").isNotNull() & ~F.isnan("v"))


def _targets_frame(spark: SparkSession, targets: list[dict]) -> DataFrame:
    rows = [(t["tid"], t["name"], t["lo"], t["hi"], t["rank"]) for t in targets]
    return spark.createDataFrame(rows, "tid int, name string, lo double, hi double, rank long")


def _in_band() -> F.Column:
    return ((F.col("lo").isNull()) | (F.col("v") >= F.col("lo"))) & ((F.col("hi").isNull()) | (F.col("v") <= F.col("hi")))


def order_statistics(values: DataFrame, wanted: dict[str, Sequence[int]], sort_limit: int = SORT_LIMIT,
                     grid: int = GRID, accuracy: int = ACCURACY) -> dict[tuple[str, int], float]:
    """The exact value at each 0-based rank of each named column of a (name, v) table.

    Each round counts, per wanted rank, the values below its bracket and the
    rows and (approximately) the distinct values inside it.  A bracket with few
    distinct values is resolved from its exact (value, count) pairs; a wider
    one is narrowed with an approximate-quantile grid of its rows.  The
    distinct estimate only routes the work; results are exact either way."""
    spark = values.sparkSession
    targets = []
    for name, ranks in wanted.items():
        for r in sorted(set(int(x) for x in ranks)):
            targets.append({"tid": len(targets), "name": name, "rank": r, "lo": None, "hi": None, "last": None})
    result: dict[tuple[str, int], float] = {}
    open_targets = list(targets)
    for _ in range(64):
        if not open_targets:
            break
        tf = F.broadcast(_targets_frame(spark, open_targets))  # one row per wanted rank
        joined = values.join(tf, "name")
        banded = F.when(_in_band(), F.col("v"))
        counts = {
            r["tid"]: r
            for r in joined.groupBy("tid").agg(
                F.count_if(F.col("lo").isNotNull() & (F.col("v") < F.col("lo"))).alias("below"),
                F.count_if(_in_band()).alias("band"),
                F.approx_count_distinct(banded, 0.05).alias("distinct"),
                F.min(banded).alias("band_min"),
                F.max(banded).alias("band_max"),
            ).collect()
        }
        to_resolve, to_narrow, still_open = [], [], []
        for t in open_targets:
            c = counts.get(t["tid"])
            below, band = (c["below"], c["band"]) if c else (0, 0)
            if not (below <= t["rank"] < below + band):
                # The approximate bracket missed: widen the side that was wrong.
                if t["rank"] < below:
                    t["lo"] = None
                else:
                    t["hi"] = None
                still_open.append(t)
                continue
            stalled = t["last"] is not None and c["distinct"] >= t["last"]
            t["last"] = c["distinct"]
            if c["band_min"] == c["band_max"]:
                result[(t["name"], t["rank"])] = float(c["band_min"])
            elif c["distinct"] <= sort_limit // 2:
                t["offset"] = t["rank"] - below
                to_resolve.append(t)
            elif stalled:
                result[(t["name"], t["rank"])] = _value_at(values, t, t["rank"] - below)
            else:
                t["below"], t["band"] = below, band
                to_narrow.append(t)
        if to_resolve:
            rf = F.broadcast(_targets_frame(spark, to_resolve))
            pairs = (
                values.join(rf, "name").where(_in_band())
                .groupBy("tid", "v").agg(F.count(F.lit(1)).alias("n"))
                .groupBy("tid").agg(F.sort_array(F.collect_list(F.struct("v", "n"))).alias("vn"))
                .collect()
            )
            by_tid = {r["tid"]: r["vn"] for r in pairs}
            for t in to_resolve:
                result[(t["name"], t["rank"])] = _pick(by_tid[t["tid"]], t["offset"])
        if to_narrow:
            probs = [i / grid for i in range(grid + 1)]
            nf = F.broadcast(_targets_frame(spark, to_narrow))
            grids = {
                r["tid"]: r["g"]
                for r in values.join(nf, "name").where(_in_band())
                .groupBy("tid").agg(F.percentile_approx("v", probs, accuracy).alias("g")).collect()
            }
            for t in to_narrow:
                g = grids[t["tid"]]
                q = (t["rank"] - t["below"]) / max(t["band"] - 1, 1)
                j = q * grid
                t["lo"] = float(g[max(0, math.floor(j) - 2)])
                t["hi"] = float(g[min(grid, math.ceil(j) + 2)])
                still_open.append(t)
        open_targets = still_open
    if open_targets:
        raise RuntimeError("quantile search did not converge")
    return result


def _value_at(values: DataFrame, target: dict, rank: int) -> float:
    """The value at ``rank`` within the target's bracket, from running totals over
    the counts of its distinct values."""
    inside = F.col("name") == target["name"]
    if target["lo"] is not None:
        inside &= F.col("v") >= target["lo"]
    if target["hi"] is not None:
        inside &= F.col("v") <= target["hi"]
    counts = values.where(inside).groupBy("v").agg(F.count(F.lit(1)).alias("n"))
    return float(running_total(counts, ["v"], "n").where(F.col("running") > rank).agg(F.min("v")).first()[0])


def _pick(pairs, rank: int) -> float:
    seen = 0
    for item in pairs:
        seen += item["n"]
        if seen > rank:
            return float(item["v"])
    raise ValueError("rank beyond the values")


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
                    values: DataFrame | None = None, sort_limit: int = SORT_LIMIT) -> dict[str, dict[float, float | None]]:
    """{column: {p: quantile}} with linear interpolation at (m - 1) * p.

    One aggregate gives each column's count and approximate number of distinct
    values; a column with few distinct values is resolved from its (value,
    count) pairs in one more aggregate, the others by :func:`order_statistics`.
    A column with no values gets None.  ``values`` may pass a prepared (name, v)
    table (e.g. with imputed values) instead of reading ``df``."""
    values = long_values(df, cols) if values is None else values
    stats_rows = values.groupBy("name").agg(
        F.count(F.lit(1)).alias("m"), F.approx_count_distinct("v", 0.05).alias("d")).collect()
    counts = {r["name"]: r["m"] for r in stats_rows}
    few = sorted(r["name"] for r in stats_rows if r["d"] <= sort_limit // 2)
    wanted: dict[str, set[int]] = {}
    for c in cols:
        m = counts.get(c, 0)
        if m == 0:
            continue
        for p in probs:
            pos = (m - 1) * p
            wanted.setdefault(c, set()).update({math.floor(pos), math.ceil(pos)})
    stats: dict[tuple[str, int], float] = {}
    if few:
        pairs = (values.where(F.col("name").isin(few)).groupBy("name", "v").agg(F.count(F.lit(1)).alias("n"))
                 .groupBy("name").agg(F.sort_array(F.collect_list(F.struct("v", "n"))).alias("vn")).collect())
        for r in pairs:
            for rank in wanted.get(r["name"], ()):
                stats[(r["name"], rank)] = _pick(r["vn"], rank)
    rest = {c: ranks for c, ranks in wanted.items() if c not in few}
    if rest:
        stats.update(order_statistics(values, rest))
    out: dict[str, dict[float, float | None]] = {}
    for c in cols:
        m = counts.get(c, 0)
        out[c] = {}
        for p in probs:
            if m == 0:
                out[c][p] = None
                continue
            pos = (m - 1) * p
            lo, hi = stats[(c, math.floor(pos))], stats[(c, math.ceil(pos))]
            frac = pos - math.floor(pos)
            out[c][p] = lo + (hi - lo) * frac if frac else lo
    return out


def approx_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
                     accuracy: int = 10_000) -> dict[str, dict[float, float | None]]:
    """{column: {p: value}} from one pass of Spark's quantile sketch; the rank of
    each value is within m / accuracy of the exact rank."""
    row = df.agg(*[
        F.percentile_approx(F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")), list(probs), accuracy).alias(c)
        for c in cols
    ]).first()
    return {c: {p: (None if row[c] is None else float(row[c][i])) for i, p in enumerate(probs)} for c in cols}
