"""Repeated and corrected records: duplicate reports and keep-latest merges.

Both are keyed aggregates with map-side partial aggregation, so a key that
holds a third of all rows is combined inside every task before the shuffle
instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Keys occurring in two or more rows: n_rows, n_versions (distinct rows over
    all columns, NULL equal to NULL and NaN equal to NaN), and the first and last
    ``time_col``."""
    # Only rows whose key repeats are shuffled whole.
    repeated = df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n")).where("_n >= 2")
    rows = df.join(repeated, F.col(key).eqNullSafe(F.col("_key")), "left_semi")
    versions = rows.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy(key)
        .agg(
            F.sum("_n").alias("n_rows"),
            F.count(F.lit(1)).alias("n_versions"),
            F.min(time_col).alias("first_reported"),
            F.max(time_col).alias("last_reported"),
        )
        .where(F.col("n_rows") >= 2)
        .select(key, F.col("n_rows").cast("bigint"), F.col("n_versions").cast("bigint"),
                "first_reported", "last_reported")
    )


def latest_per_key(df: DataFrame, key: str, time_col: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``time_col``; among rows tied on
    it, the one whose remaining columns compare smallest (NULL first).

    Implemented as ``min`` of a struct led by the negated time, which Spark
    aggregates partially in every task."""
    columns = [c for c in (columns or df.columns) if c not in (key,)]
    rest = [c for c in columns if c != time_col]
    # A time without zone is compared as it stands, not through the session's zone.
    if dict(df.dtypes)[time_col] == "timestamp_ntz":
        age = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") - F.col(time_col)
    else:
        age = -F.unix_micros(F.col(time_col).cast("timestamp"))
    packed = F.struct(
        age.alias("_neg_t"),
        *[F.col(c) for c in rest],
        F.col(time_col),
    )
    best = df.groupBy(key).agg(F.min(packed).alias("_best"))
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in columns])
