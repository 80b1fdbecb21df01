"""Reading and writing Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the Parquet dataset at ``path`` with the rows of ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def roundtrip_parquet(spark: SparkSession, df: DataFrame, path: str, view: str) -> DataFrame:
    """Store ``df`` as Parquet, then reload it in a fresh session.

    The fresh session shares the cluster but not temp views, cached plans or
    SQL settings, so only the files carry the data across.  The reloaded table
    is registered as the SQL view ``view`` in that session and returned."""
    write_parquet(df, path)
    fresh = spark.newSession()
    reloaded = fresh.read.parquet(path)
    reloaded.createOrReplaceTempView(view)
    return fresh.table(view)
