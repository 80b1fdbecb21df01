"""Support vector classification with a Gaussian (RBF) kernel, approximated
by random Fourier features.

Rows are mapped to sqrt(2 / D) * cos(W x + b) with W ~ N(0, 2 gamma) and
b ~ U(0, 2 pi), seeded; inner products of the mapped rows approximate
exp(-gamma ||x - x'||^2).  One classifier per class tells it from the rest, with
squared hinge loss.  Each is found by Newton steps: the second derivatives are a
D x D matrix, summed over all tasks in one pass, and training ends when the
gradient is gone.  Mapped rows are never stored.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadro.operators.cells import matrix
from cuadro.session import ship_package

#: Training ends when the gradient is below this share of its first length.
TOLERANCE = 1e-6
#: Lengths tried for each Newton step.
STEPS = 0.5 ** np.arange(8)


@dataclass(frozen=True)
class KernelClassifier:
    """``directions`` and ``offsets`` of the mapping; ``weights`` has a column for each
    class, the last row being the intercepts."""

    directions: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray

    def mapped(self, x: np.ndarray) -> np.ndarray:
        waves = np.cos(x @ self.directions + self.offsets) * np.sqrt(2.0 / len(self.offsets))
        return np.c_[waves, np.ones(len(x))]

    def margins(self, x: np.ndarray) -> np.ndarray:
        return self.mapped(x) @ self.weights


def _sum(rows: DataFrame, share: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows (features, label) of ``share(features, labels)``."""

    def work(batches):
        total = sum(share(matrix(b.column("features")), np.asarray(b.column("label"))) for b in batches if b.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"shares": pa.array([total.ravel()], pa.list_(pa.float64()))})

    shares = rows.mapInArrow(work, "shares array<double>").select(F.posexplode("shares").alias("place", "share"))
    total = shares.groupBy("place").agg(F.sum("share").alias("total")).orderBy("place").toArrow()
    return np.asarray(total.column("total"))


def fit_rbf_svm(train: DataFrame, cols: Sequence[str], label_index: str, n_classes: int, gamma: float, c: float = 1.0,
                n_components: int = 200, seed: int = 42, tolerance: float = TOLERANCE) -> KernelClassifier:
    """Fit on ``train``, whose ``label_index`` holds 0 ... ``n_classes`` - 1.

    Minimises |w|^2 / 2 + c * sum of max(0, 1 - y f(x))^2 for each class."""
    ship_package(train.sparkSession)
    rows = train.select(F.array(*[F.col(x).cast("double") for x in cols]).alias("features"),
                        F.col(label_index).cast("int").alias("label")).persist()
    draw, width = np.random.default_rng(seed), n_components + 1
    start = KernelClassifier(draw.normal(0.0, np.sqrt(2.0 * gamma), size=(len(cols), n_components)),
                             draw.uniform(0.0, 2.0 * np.pi, size=n_components), np.zeros((width, n_classes)))
    plain = np.r_[np.ones(n_components), 0.0]  # The intercept is free.
    weights, first = start.weights, None
    side = lambda labels, k: np.where(labels == k, 1.0, -1.0)
    while True:

        def derivatives(x: np.ndarray, labels: np.ndarray, weights: np.ndarray = weights) -> np.ndarray:
            z, out = start.mapped(x), []
            for k in range(n_classes):
                y, f = side(labels, k), z @ weights[:, k]
                z_in, miss = z[y * f < 1], (f - y)[y * f < 1]
                out.append(np.c_[z_in.T @ z_in, z_in.T @ miss])
            return np.stack(out)

        sums = 2 * c * _sum(rows, derivatives).reshape(n_classes, width, width + 1)
        gradient = np.stack([plain * weights[:, k] + sums[k, :, -1] for k in range(n_classes)], axis=1)
        first = np.linalg.norm(gradient) if first is None else first
        if np.linalg.norm(gradient) <= tolerance * first:
            break
        # The small term keeps the intercept's row solvable when no row is inside the margin.
        step = np.stack([np.linalg.solve(sums[k, :, :-1] + np.diag(plain + 1e-9), gradient[:, k]) for k in range(n_classes)], axis=1)

        def losses(x: np.ndarray, labels: np.ndarray, weights: np.ndarray = weights, step: np.ndarray = step) -> np.ndarray:
            z = start.mapped(x)
            f, move = z @ weights, z @ step
            return np.array([[(np.maximum(0, 1 - side(labels, k) * (f[:, k] - t * move[:, k])) ** 2).sum() for t in STEPS]
                             for k in range(n_classes)])

        tried = weights[:, :, None] - step[:, :, None] * STEPS
        cost = c * _sum(rows, losses).reshape(n_classes, -1) + (plain[:, None, None] * tried ** 2).sum(0) / 2
        moved = np.stack([tried[:, k, cost[k].argmin()] for k in range(n_classes)], axis=1)
        if np.abs(moved - weights).max() <= 1e-12 * max(1.0, np.abs(weights).max()):
            break
        weights = moved
    rows.unpersist()
    return KernelClassifier(start.directions, start.offsets, weights)


def decision_values(df: DataFrame, cols: Sequence[str], model: KernelClassifier, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus ``margins``, the decision value of each class, and
    ``pred_index``, the class with the largest."""
    ship_package(df.sparkSession)

    @F.arrow_udf("array<double>")
    def margins(features: pa.Array) -> pa.Array:
        return pa.array(list(model.margins(matrix(features))), pa.list_(pa.float64()))

    scored = df.select(*keep, margins(F.array(*[F.col(c).cast("double") for c in cols])).alias("margins"))
    best = F.array_position("margins", F.array_max("margins")) - 1
    return scored.select(*keep, best.cast("int").alias("pred_index"), "margins")
