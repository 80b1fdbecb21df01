"""Global order without a single-task window.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
task.  Here rows are first cut into ranges of the leading order column (split
points from an approximate quantile pass), each range is numbered on its own,
and a small table of per-range totals supplies the offsets.  That table has one
row per (group, range), so broadcasting it is bounded by the number of groups
times the number of ranges; callers use it where groups are few (classes,
models).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_RANGE = 2_000_000


def _range_column(df: DataFrame, lead: str, n_rows: int, rows_per_range: int) -> tuple[DataFrame, int]:
    """Add ``_range``: a bucket id that never decreases with ``lead``."""
    n_ranges = max(1, math.ceil(n_rows / rows_per_range))
    if n_ranges == 1:
        return df.withColumn("_range", F.lit(0)), 1
    probs = [i / n_ranges for i in range(1, n_ranges)]
    cuts = df.agg(F.percentile_approx(F.col(lead).cast("double"), probs, 10_000).alias("q")).first()["q"]
    splits = sorted(set(float(c) for c in cuts if c is not None))
    splits = [-math.inf, *splits, math.inf]
    tmp = df.withColumn("_lead_d", F.col(lead).cast("double"))
    bucketed = Bucketizer(splits=splits, inputCol="_lead_d", outputCol="_range_d", handleInvalid="keep").transform(tmp)
    return bucketed.withColumn("_range", F.col("_range_d").cast("int")).drop("_lead_d", "_range_d"), len(splits) - 1


def running_total(df: DataFrame, order: Sequence[str | Column], weight: str | Column | None = None,
                  out: str = "running", partition: Sequence[str] = (),
                  rows_per_range: int = DEFAULT_ROWS_PER_RANGE, n_rows: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``weight`` (1 per row when None) over the rows of
    the same ``partition`` group up to and including this one in the order
    ``order`` (ascending; the leading column must be a numeric column name).

    Give ``order`` enough columns to make it total: rows that tie on all of them
    are summed in an arbitrary order.  ``n_rows`` saves a count when known."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    lead = order[0]
    if not isinstance(lead, str):
        raise TypeError("the leading order column must be named")
    part = list(partition)
    w = F.lit(1).cast("bigint") if weight is None else (F.col(weight) if isinstance(weight, str) else weight)
    df = df.withColumn("_w", w)
    if n_rows is None:
        n_rows = df.count()
    ranged, n_ranges = _range_column(df, lead, n_rows, rows_per_range)
    within = (Window.partitionBy(*part, "_range").orderBy(*order_cols)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranged = ranged.withColumn("_local", F.sum("_w").over(within))
    if n_ranges == 1:
        return ranged.withColumn(out, F.col("_local")).drop("_w", "_local", "_range")
    totals = ranged.groupBy(*part, "_range").agg(F.sum("_w").alias("_tot"))
    before = Window.partitionBy(*part).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_tot").over(before), F.lit(0))).drop("_tot")
    # One row per (group, range): bounded by the range count times the group count.
    joined = ranged.join(F.broadcast(offsets), [*part, "_range"], "left")
    return joined.withColumn(out, F.col("_local") + F.col("_offset")).drop("_w", "_local", "_range", "_offset")


def row_index(df: DataFrame, order: Sequence[str | Column], out: str = "row_index",
              rows_per_range: int = DEFAULT_ROWS_PER_RANGE, n_rows: int | None = None) -> DataFrame:
    """Gap-free 0-based index in the global order ``order``."""
    numbered = running_total(df, order, None, out="_run", rows_per_range=rows_per_range, n_rows=n_rows)
    return numbered.withColumn(out, (F.col("_run") - 1).cast("bigint")).drop("_run")
