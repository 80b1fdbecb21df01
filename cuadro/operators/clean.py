"""Cleaning numeric columns: median filling, interquartile fences, outlier
removal and standardization, fitted once and applied as plain expressions.

Fitting runs distributed aggregates (exact quantiles by narrowing, means and
population deviations); the fitted state is a handful of numbers per column,
so applying it is a projection and a filter that Spark can push into the scan
and recompute cheaply.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadro.operators.quantiles import approx_quantiles, exact_quantiles, long_values

FENCE_WIDTH = 1.5


def _value(c: str) -> Column:
    """The column as double with NaN treated as missing."""
    v = F.col(c).cast("double")
    return F.when(~F.isnan(v), v)


@dataclass
class CleanModel:
    """Fitted cleaning state for a set of numeric columns."""

    cols: list[str]
    medians: dict[str, float | None] = field(default_factory=dict)
    q1: dict[str, float | None] = field(default_factory=dict)
    q3: dict[str, float | None] = field(default_factory=dict)
    means: dict[str, float] = field(default_factory=dict)
    sds: dict[str, float] = field(default_factory=dict)
    n_before: int = 0
    n_after: int = 0

    def lower(self, c: str) -> float | None:
        if self.q1.get(c) is None:
            return None
        return self.q1[c] - FENCE_WIDTH * (self.q3[c] - self.q1[c])

    def upper(self, c: str) -> float | None:
        if self.q3.get(c) is None:
            return None
        return self.q3[c] + FENCE_WIDTH * (self.q3[c] - self.q1[c])

    def filled(self, c: str) -> Column:
        m = self.medians.get(c)
        return _value(c) if m is None else F.coalesce(_value(c), F.lit(m))

    def impute(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        return df.select(*keep, *[self.filled(c).alias(c) for c in self.cols])

    def inside_fences(self) -> Column:
        """True when every filled value lies within its fences, bounds included."""
        cond = F.lit(True)
        for c in self.cols:
            lo, hi = self.lower(c), self.upper(c)
            if lo is None:
                continue
            v = F.col(c)
            cond = cond & v.isNotNull() & (v >= F.lit(lo)) & (v <= F.lit(hi))
        return cond

    def filter_outliers(self, imputed: DataFrame) -> DataFrame:
        return imputed.where(self.inside_fences())

    def standardize(self, kept: DataFrame, keep: Sequence[str]) -> DataFrame:
        return kept.select(*keep, *[
            ((F.col(c) - F.lit(self.means[c])) / F.lit(self.sds[c] if self.sds[c] else 1.0)).alias(c)
            for c in self.cols
        ])

    def transform(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Fill, drop outliers and standardize."""
        return self.standardize(self.filter_outliers(self.impute(df, keep)), keep)

    def fences_table(self, spark) -> DataFrame:
        rows = []
        for c in self.cols:
            q1, q3 = self.q1.get(c), self.q3.get(c)
            iqr = None if q1 is None else q3 - q1
            rows.append((c, q1, q3, iqr, self.lower(c), self.upper(c)))
        return spark.createDataFrame(rows, "genre string, q1 double, q3 double, iqr double, lower double, upper double")


def fit_medians(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    q = exact_quantiles(df, cols, [0.5])
    return {c: q[c][0.5] for c in cols}


def fit_fences(imputed: DataFrame, cols: Sequence[str], exact: bool = True,
               accuracy: int = 10_000) -> tuple[dict, dict]:
    """Q1 and Q3 of the (already filled) columns."""
    q = exact_quantiles(imputed, cols, [0.25, 0.75]) if exact else approx_quantiles(imputed, cols, [0.25, 0.75], accuracy)
    return {c: q[c][0.25] for c in cols}, {c: q[c][0.75] for c in cols}


def fit_clean(df: DataFrame, cols: Sequence[str], keep: Sequence[str], exact: bool = True,
              standardize: bool = True) -> CleanModel:
    """Fit the whole cleaning chain on ``df``.

    Medians and quartiles come from all rows; means and population deviations
    from the rows kept by the fences.  ``exact=False`` uses one sketch pass per
    statistic instead of exact order statistics, for very large tables."""
    model = CleanModel(list(cols))
    if exact:
        model.medians = fit_medians(df, cols)
    else:
        q = approx_quantiles(df, cols, [0.5])
        model.medians = {c: q[c][0.5] for c in cols}
    imputed = model.impute(df, keep)
    model.q1, model.q3 = fit_fences(imputed, cols, exact=exact)
    if standardize:
        kept = model.filter_outliers(imputed)
        aggs = [F.count(F.lit(1)).alias("_n")]
        for i, c in enumerate(cols):
            aggs += [F.avg(c).alias(f"m{i}"), F.stddev_pop(c).alias(f"s{i}")]
        before = df.count()
        row = kept.agg(*aggs).first()
        model.n_before, model.n_after = before, int(row["_n"])
        for i, c in enumerate(cols):
            model.means[c] = row[f"m{i}"] if row[f"m{i}"] is not None else 0.0
            model.sds[c] = row[f"s{i}"] if row[f"s{i}"] is not None else 0.0
    return model


__all__ = ["CleanModel", "fit_clean", "fit_fences", "fit_medians", "long_values"]
