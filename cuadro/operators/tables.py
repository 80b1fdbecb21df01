"""A current-state table kept as numbered Parquet snapshots.

Each merge reads the newest complete snapshot, combines it with the new rows
and writes the result as the next snapshot; a snapshot counts once Spark has
written its ``_SUCCESS`` marker.  Readers never see a half-written table, a
failed merge leaves the previous snapshot in place, and replaying a merge
writes the same rows again.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from cuadro.operators.dedupe import latest_per_key

SNAPSHOT_PREFIX = "snapshot="
#: Rows for one task of a step that holds its rows in memory.
TASK_ROWS = 500_000


def task_count(n_rows: int | None, task_rows: int = TASK_ROWS) -> int:
    """Tasks for ``n_rows`` rows, so that each gets about ``task_rows`` at most."""
    return max(1, math.ceil((n_rows or 0) / task_rows))


def _snapshots(spark: SparkSession, table_path: str) -> list[int]:
    """Complete snapshot numbers, listed through Hadoop's FileSystem so the table
    may live on any shared store the cluster can reach."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(table_path)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith(SNAPSHOT_PREFIX) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(name[len(SNAPSHOT_PREFIX):]))
    return sorted(found)


def snapshot_path(table_path: str, number: int) -> str:
    return f"{table_path.rstrip('/')}/{SNAPSHOT_PREFIX}{number:08d}"


def read_current(spark: SparkSession, table_path: str, before: int | None = None) -> DataFrame | None:
    """The newest complete snapshot (numbered below ``before`` when given), or
    None for a new table."""
    snaps = [s for s in _snapshots(spark, table_path) if before is None or s < before]
    return spark.read.parquet(snapshot_path(table_path, snaps[-1])) if snaps else None


def write_snapshot(df: DataFrame, table_path: str, number: int) -> str:
    """Write ``df`` as snapshot ``number`` (replacing a partial or earlier attempt)."""
    path = snapshot_path(table_path, number)
    df.write.mode("overwrite").parquet(path)
    return path


def write_next(df: DataFrame, table_path: str) -> str:
    """Write ``df`` as the next snapshot and return its path."""
    snaps = _snapshots(df.sparkSession, table_path)
    path = snapshot_path(table_path, (snaps[-1] + 1) if snaps else 1)
    df.write.mode("overwrite").parquet(path)
    return path


def merge_latest(spark: SparkSession, table_path: str, new_rows: DataFrame, key: str, time_col: str) -> DataFrame:
    """Merge ``new_rows`` into the keep-latest table at ``table_path``.

    The result holds one row per key, the latest ``time_col`` winning (ties to
    the smallest row), so merging the same rows again changes nothing."""
    current = read_current(spark, table_path)
    combined = new_rows if current is None else current.unionByName(new_rows.select(*current.columns))
    merged = latest_per_key(combined, key, time_col, columns=new_rows.columns)
    path = write_next(merged.select(*new_rows.columns), table_path)
    return spark.read.parquet(path)


class Rounds:
    """Materialize the state of an iterative job once per round.

    Each round's table is written as Parquet to one of two folders under the
    shared folder (alternating, so a round never overwrites what it reads) and
    read back: lineage and size estimates both restart from the files, and a
    lost executor recomputes at most one round."""

    def __init__(self, spark: SparkSession, name: str):
        from cuadro.session import new_work_path

        self.spark = spark
        self.base = new_work_path(spark, name)
        self.round = 0

    def save(self, df: DataFrame) -> DataFrame:
        path = f"{self.base}/r{self.round % 2}"
        self.round += 1
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)
