"""Cells of near points, for searches that need not compare every two points.

Points are cut into boxes by a k-d tree: a cell with too many points is split at
the median of its widest coordinate, until none holds more than ``cell_rows``.
Where many points share a value, other coordinates tell them apart, so give
distinct points.  The tree is found on a sample of bounded size; it and the
boxes (at most ``MOST_CELLS``; very large tables get larger cells) are all that
the driver and the tasks hold besides the points of one cell.

A search sends a point to the cells within its reach and lets it meet the points
that live there (:func:`meet`).
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadro.operators.tables import Rounds, task_count
from cuadro.session import ship_package

CELL_ROWS = 4096
MOST_CELLS = 65_536
#: Sampled points for each cell to be.
SAMPLE_ROWS = 16
#: Visitors of a cell that are compared at a time.
MOST_VISITORS = 32_768
#: Cells, or parts of the visitors of one, that a task takes on average.
TASK_CELLS = 8


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of a list column of equal lengths as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)


@dataclass
class Cells:
    """A k-d tree whose leaves are the cells, named by their place in the tree.

    ``axis`` is a node's coordinate to cut (-1: a cell), ``cut`` the largest value
    that goes to the first of its two ``children``.  ``low`` and ``high`` bound the
    points of each cell in ``names``."""

    axis: np.ndarray
    cut: np.ndarray
    children: np.ndarray
    names: np.ndarray | None = None
    low: np.ndarray | None = None
    high: np.ndarray | None = None

    def home(self, points: np.ndarray) -> np.ndarray:
        at, rows = np.zeros(len(points), np.int32), np.arange(len(points))
        while len(rows := rows[self.axis[at[rows]] >= 0]):
            node = at[rows]
            at[rows] = self.children[node, (points[rows, self.axis[node]] > self.cut[node]).astype(int)]
        return at

    def within(self, points: np.ndarray, reach: np.ndarray) -> list[np.ndarray]:
        """For each point the cells that hold points at most ``reach`` away."""
        found, step = [], max(1, 4_000_000 // len(self.names))
        for at in range(0, len(points), step):
            some, far = points[at:at + step], np.zeros((len(points[at:at + step]), len(self.names)))
            for i in range(points.shape[1]):
                x = some[:, i, None]
                far += np.maximum(np.maximum(self.low[:, i] - x, x - self.high[:, i]), 0) ** 2
            # Distances are computed in different ways: allow for rounding.
            near = far <= reach[at:at + step, None] ** 2 * (1 + 1e-9) + 1e-12
            found += [self.names[row] for row in near]
        return found

    def home_column(self, features: Column | str) -> Column:
        cells = self

        @F.arrow_udf("int")
        def home(points: pa.Array) -> pa.Array:
            return pa.array(cells.home(matrix(points)))

        return home(features)

    def within_column(self, features: Column | str, reach: Column | str) -> Column:
        cells = self

        @F.arrow_udf("array<int>")
        def within(points: pa.Array, reaches: pa.Array) -> pa.Array:
            return pa.array(cells.within(matrix(points), np.asarray(reaches)), pa.list_(pa.int32()))

        return within(features, reach)


def _split(points: np.ndarray, rows: float, cell_rows: float) -> tuple | None:
    """Nested (axis, cut, first half, other half) until about ``cell_rows`` of the
    ``rows`` that the sampled ``points`` stand for are in each part."""
    if rows <= cell_rows or len(points) < 2:
        return None
    spread = points.max(0) - points.min(0)
    axis = int(spread.argmax())
    if not spread[axis]:
        return None
    values = np.sort(points[:, axis])
    cut = values[(len(values) - 1) // 2]
    if cut == values[-1]:
        cut = values[np.searchsorted(values, cut) - 1]
    first = points[:, axis] <= cut
    share = first.mean()
    return (axis, cut, _split(points[first], rows * share, cell_rows), _split(points[~first], rows * (1 - share), cell_rows))


def find_cells(points: DataFrame, cell_rows: int = CELL_ROWS) -> Cells:
    """Cells for distinct ``points`` (features array<double>, no nulls)."""
    ship_package(points.sparkSession)
    points = points.select("features")
    n = points.count()
    cell_rows = max(cell_rows, math.ceil(2 * n / MOST_CELLS))
    tree, counts, turn = [[-1, 0.0, 0, 0]], {0: n}, 0
    while crowded := [name for name, rows in counts.items() if rows > cell_rows]:
        cells = _cells(tree)
        share = min(1.0, SAMPLE_ROWS * 2 ** turn / cell_rows)
        chosen = F.pmod(F.xxhash64(F.lit(turn), "features"), F.lit(1 << 30)) < int(share * (1 << 30))
        sample = matrix(points.where(chosen).toArrow().column("features"))
        home, before = cells.home(sample), len(tree)

        def grow(node: int, part: tuple | None) -> None:
            if part:
                tree[node] = [part[0], part[1], len(tree), len(tree) + 1]
                tree.extend([[-1, 0.0, 0, 0], [-1, 0.0, 0, 0]])
                first = tree[node][2]
                grow(first, part[2])
                grow(first + 1, part[3])

        for name in crowded:
            grow(name, _split(sample[home == name], counts[name], 0.7 * cell_rows))
        if len(tree) == before and share == 1.0:
            break  # Repeated points cannot be told apart.
        turn += 1
        placed = points.select(_cells(tree).home_column("features").alias("cell"))
        counts = {r["cell"]: r["count"] for r in placed.groupBy("cell").count().collect()}
    cells = _cells(tree)
    if n:
        width = len(points.first()["features"])
        bounds = points.select(cells.home_column("features").alias("cell"), "features").groupBy("cell").agg(
            F.array(*[F.min(F.col("features")[i]) for i in range(width)]).alias("low"),
            F.array(*[F.max(F.col("features")[i]) for i in range(width)]).alias("high")).orderBy("cell").toArrow()
        cells.names = np.asarray(bounds.column("cell"))
        cells.low, cells.high = matrix(bounds.column("low")), matrix(bounds.column("high"))
    return cells


def _cells(tree: list) -> Cells:
    axis, cut, first, other = zip(*tree)
    return Cells(np.array(axis), np.array(cut), np.array([first, other], np.int32).T)


def meet(residents: DataFrame, visitors: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str,
         most: int = MOST_VISITORS) -> DataFrame:
    """``work(residents, visitors)`` of each ``cell`` that has both, as one table.

    A cell with more than ``most`` visitors takes them in parts, each with all
    residents.  More cells or parts make more tasks, not longer ones.  ``visitors``
    is read twice: store it if it is costly."""
    parts = Rounds(visitors.sparkSession, "cell_parts").save(
        visitors.groupBy("cell").agg(F.ceil(F.count("*") / most).cast("int").alias("_parts")))
    n_tasks = task_count(parts.agg(F.sum("_parts")).first()[0], TASK_CELLS)
    # Fresh column identities, as both sides may come from one table.
    residents, visitors = (side.select(*[F.col(c).alias(c) for c in side.columns]) for side in (residents, visitors))
    # One row for each cell, of which there are at most MOST_CELLS.
    hosts = residents.join(F.broadcast(parts), "cell").withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    guests = visitors.join(F.broadcast(parts), "cell").withColumn(
        "_part", F.pmod(F.xxhash64(*visitors.columns), F.col("_parts")).cast("int"))

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        return work(left, right) if left.num_rows and right.num_rows else empty

    empty = pa.Table.from_pylist([], schema=arrow_schema(schema))
    hosts, guests = (side.drop("_parts").repartition(n_tasks, "cell", "_part").groupBy("cell", "_part") for side in (hosts, guests))
    return hosts.cogroup(guests).applyInArrow(run, schema)


def arrow_schema(schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(schema))
