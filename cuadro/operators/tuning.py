"""Cross-validation over given folds.

A linear model needs no more of the data than the sums of products of its
columns.  One pass collects them for each fold; the sums of the other folds then
give the solution for every penalty, and those of the fold itself its squared
error, without reading a row again.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement
from multiprocessing.pool import ThreadPool

import numpy as np
from pyspark.ml.base import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class FoldSums:
    """Sums of products of 1, the features and the target in each fold, with
    features and target measured from their means to keep precision."""

    def __init__(self, df: DataFrame, features: Sequence[str], target: str, fold: str):
        columns = [*features, target]
        means = df.agg(*[F.avg(c).alias(c) for c in columns]).first()
        self.means = np.array([means[c] or 0.0 for c in columns])
        terms = [F.lit(1.0), *[F.col(c) - F.lit(float(m)) for c, m in zip(columns, self.means)]]
        places = list(combinations_with_replacement(range(len(terms)), 2))
        rows = df.groupBy(fold).agg(*[F.sum(terms[i] * terms[j]).alias(f"p{i}_{j}") for i, j in places]).collect()
        self.folds = {}
        for r in rows:
            sums = np.zeros((len(terms), len(terms)))
            for i, j in places:
                sums[i, j] = sums[j, i] = r[f"p{i}_{j}"]
            self.folds[r[fold]] = sums
        self.total = sum(self.folds.values(), np.zeros((len(terms), len(terms))))

    def ridge(self, penalty: float, without: object = None) -> np.ndarray:
        """Intercept and coefficients with the least mean squared error plus
        ``penalty`` times the sum of squared coefficients, over all folds but one."""
        sums = self.total - self.folds.get(without, 0.0)
        size = sums[0, 0] * penalty * np.diag([0.0, *np.ones(len(sums) - 2)])
        return np.linalg.lstsq(sums[:-1, :-1] + size, sums[:-1, -1], rcond=None)[0]

    def cross_error(self, penalty: float) -> float:
        """Mean squared error of all rows, each predicted from the other folds."""
        squares = 0.0
        for fold, sums in self.folds.items():
            miss = np.r_[-self.ridge(penalty, fold), 1.0]
            squares += miss @ sums @ miss
        return float(squares / self.total[0, 0])

    def predictor(self, penalty: float) -> tuple[float, list[float]]:
        """Intercept and coefficients for features as they are, from all rows."""
        first, *slopes = self.ridge(penalty)
        return float(first + self.means[-1] - np.dot(slopes, self.means[:-1])), [float(s) for s in slopes]


def cross_errors(df: DataFrame, estimators: Sequence[Estimator], label: str, fold: str, parallel: int = 5) -> list[float]:
    """Mean squared error of all rows, each predicted by an estimator's model of the
    other folds, for each of ``estimators``; fits run ``parallel`` at a time."""
    folds = [r[0] for r in df.select(fold).distinct().collect()]

    def squares(task: tuple[Estimator, object]) -> tuple[float, int]:
        estimator, left_out = task
        model = estimator.fit(df.where(F.col(fold) != F.lit(left_out)))
        miss = F.col(label) - F.col("prediction")
        return model.transform(df.where(F.col(fold) == F.lit(left_out))).agg(F.sum(miss * miss), F.count("*")).first()

    with ThreadPool(parallel) as pool:
        done = pool.map(squares, [(e, f) for e in estimators for f in folds], chunksize=1)
    width = len(folds)
    return [sum(s for s, _ in done[k:k + width]) / sum(n for _, n in done[k:k + width]) for k in range(0, len(done), width)]
