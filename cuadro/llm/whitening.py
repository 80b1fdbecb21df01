"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

With X the centred vectors as rows, alternating products Xv and X'u build two
orthonormal bases in which X is a small (block) bidiagonal matrix; its singular
value decomposition yields the principal components and deviations of the
vectors.  A step handles a block of directions at once: one pass over the rows,
in which every task forms Xv for its rows and at once their share of X'u, and
sums it.  Only sums reach the driver, a few numbers for each dimension.  Every new
block is made orthogonal to all earlier ones on both sides.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadro.session import ship_package

#: Directions with less than this share of the total deviation count as constant: squares resolve no less.
FLAT = 1e-7
#: Rounding errors as a share of the total deviation; a component is done when its residual is no larger.
ROUNDING = 1e-12


@dataclass(frozen=True)
class Whitening:
    """``components`` are unit vectors as columns, with the ``deviations`` of the
    vectors along them, largest first; ``explained`` are their shares of the
    total variance."""

    n: int
    mean: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray


def complete_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, vector) of the rows whose vector is neither null nor empty nor
    holds null or non-finite entries."""
    vector = F.col(vector_col).cast("array<double>")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vectors.select(F.col(id_col).alias("vec_id"), vector.alias("vector")).where(
        (F.size("vector") > 0) & F.forall("vector", finite))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column(batch.num_columns - 1)
    return np.asarray(column.flatten()).reshape(len(column), -1)


def _sums(rows: DataFrame, share: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all ``rows`` (vector) of ``share(matrix of some rows)``, a flat array."""

    def work(batches):
        total = sum(share(_matrix(batch)) for batch in batches if batch.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"shares": pa.array([total], pa.list_(pa.float64()))})

    shares = rows.mapInArrow(work, "shares array<double>").select(F.posexplode("shares").alias("place", "share"))
    return np.array([r["total"] for r in shares.groupBy("place").agg(F.sum("share").alias("total")).orderBy("place").collect()])


def _new_directions(block: np.ndarray, known: np.ndarray, least: float) -> np.ndarray:
    """An orthonormal basis of what ``block`` adds to the orthonormal ``known``, but
    for parts shorter than ``least``."""
    for _ in range(2):
        block = block - known @ (known.T @ block)
    basis, sizes, _ = np.linalg.svd(block, full_matrices=False)
    basis = basis[:, sizes > least]
    return np.linalg.qr(basis - known @ (known.T @ basis))[0]


def fit_whitening(vectors: DataFrame, most: int = 8, seed: int = 5) -> Whitening:
    """Learn from all rows of :func:`complete_vectors` up to ``most`` components.

    There are fewer where the vectors vary in fewer directions, and none where
    all are equal or there are no rows.  Vectors must be of one width."""
    ship_package(vectors.sparkSession)
    rows = vectors.select("vector").persist()
    n, width, widest = rows.agg(F.count("*"), F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if width != widest:
        raise ValueError(f"vectors of {width} to {widest} entries cannot be whitened together")
    width = width or 0
    mean = np.zeros(width)
    for _ in range(2 if n else 0):  # The second pass removes the rounding of the first.
        mean = mean + _sums(rows, lambda x, mean=mean: (x - mean).sum(0)) / n
    variance = _sums(rows, lambda x: np.array([((x - mean) ** 2).sum()]))[0] / n if n else 0.0
    scale = np.sqrt(variance)
    if scale <= ROUNDING * np.linalg.norm(mean):
        rows.unpersist()
        return Whitening(n, mean, np.zeros((width, 0)), np.zeros(0), np.zeros(0))

    # With A = X / sqrt(n): right holds orthonormal directions v, U = A @ left the
    # orthonormal left basis, whose rows are formed again where needed, and
    # pulled = A'U.  A @ right = U @ small, block bidiagonal but for rounding.
    right = left = pulled = np.zeros((width, 0))
    small = np.zeros((0, 0))
    fresh = np.linalg.qr(np.random.default_rng(seed).standard_normal((width, min(width, most))))[0]
    while True:
        known, size = left.shape[1], fresh.shape[1]
        basis = np.c_[left, fresh]

        def products(x: np.ndarray, basis: np.ndarray = basis, size: int = size) -> np.ndarray:
            x = (x - mean) / np.sqrt(n)
            u = x @ basis
            return (np.c_[u, x].T @ u[:, -size:]).ravel()

        overlap, inner, back = np.split(_sums(rows, products).reshape(-1, size), [known, known + size])
        # A @ fresh without its part in U, made orthonormal: U grows by (A @ fresh - U @ overlap) @ turn / lengths.
        squares, turn = np.linalg.eigh(inner - overlap.T @ overlap)
        kept = squares > (FLAT * scale) ** 2
        lengths, turn = np.sqrt(squares[kept]), turn[:, kept]
        right = np.c_[right, fresh]
        left = np.c_[left, (fresh - left @ overlap) @ turn / lengths]
        pulled = np.c_[pulled, (back - pulled @ overlap) @ turn / lengths]
        small = np.block([[small, overlap], [np.zeros((len(lengths), small.shape[1])), lengths[:, None] * turn.T]])
        u, deviations, v = np.linalg.svd(small, full_matrices=False)
        top = deviations[:most] > FLAT * scale
        u, deviations, components = u[:, :most][:, top], deviations[:most][top], right @ v[:most][top].T
        residual = np.linalg.norm(pulled @ u - components * deviations, axis=0)
        fresh = _new_directions(pulled[:, known:], right, ROUNDING * scale)[:, :width - right.shape[1]]
        if residual.max(initial=0.0) <= ROUNDING * scale or not fresh.shape[1]:
            break
    rows.unpersist()
    return Whitening(n, mean, components, deviations, deviations ** 2 / variance)


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """(vec_id, vector, whitened) for each row of :func:`complete_vectors`: its
    centred vector along each component, divided by the deviation there."""
    ship_package(vectors.sparkSession)
    turn = model.components / model.deviations

    def work(batches):
        for batch in batches:
            if batch.num_rows:
                white = list((_matrix(batch) - model.mean) @ turn)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(white, pa.list_(pa.float64()))],
                                                 ["vec_id", "vector", "whitened"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "vector").mapInArrow(
        work, f"vec_id {id_type}, vector array<double>, whitened array<double>")
