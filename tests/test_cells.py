"""Cells of near points, and the searches that run on them, against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from cuadro.operators.cells import find_cells, meet

POINTS = "id long, features array<double>"


def table(spark, x, first=0):
    return spark.createDataFrame([(first + i, row.tolist()) for i, row in enumerate(x)], POINTS).repartition(3)


def hot_value_points(draw, n: int) -> np.ndarray:
    """A third of the points share the widest coordinate's value."""
    x = draw.normal(size=(n, 3)) * [5, 1, 1]
    x[::3, 0] = 2.0
    return x


def test_no_cell_exceeds_its_size_when_many_points_share_a_value(spark):
    x = hot_value_points(np.random.default_rng(1), 3000)
    cells = find_cells(table(spark, x), cell_rows=100)
    names, counts = np.unique(cells.home(x), return_counts=True)
    assert counts.max() <= 100 and len(names) < 120
    for name, low, high in zip(cells.names, cells.low, cells.high):
        inside = x[cells.home(x) == name]
        assert (inside.min(0) == low).all() and (inside.max(0) == high).all()


def test_cells_within_reach_hold_all_near_points(spark):
    draw = np.random.default_rng(2)
    x, asked = hot_value_points(draw, 1000), draw.normal(size=(50, 3)) * 4
    cells = find_cells(table(spark, x), cell_rows=60)
    home = cells.home(x)
    for point, near in zip(asked, cells.within(asked, np.full(50, 1.5))):
        d = np.sqrt(((x - point) ** 2).sum(1))
        assert set(home[d <= 1.5]) <= set(near) and len(near) < len(cells.names)


def test_more_cells_make_more_tasks(spark):
    """No task waits for the cells of another, however many rows there are."""
    rows = spark.range(800).selectExpr("id", "id % 80 AS cell")
    met = meet(rows, rows, lambda residents, visitors: visitors.select(["id"]), "id bigint")
    assert met.rdd.getNumPartitions() == 10 and met.count() == 800
