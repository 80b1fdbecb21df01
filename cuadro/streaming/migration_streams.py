"""Streaming versions of two migration reports.

Both read Parquet files as they land in a folder (oldest first, up to a total
size per micro-batch, so that many small files need few batches) and keep their totals in a snapshot table:

* reasons by origin region: running record counts per (Region, razon);
* landed-line quality: running header / valid / bad line counts per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cuadro.plans.migration import CSV_HEADER, CSV_KINDS, region_column
from cuadro.sources.csv_lines import line_kind
from cuadro.streaming.running_counts import read_counts, run_counts


#: Bytes of the files that one micro-batch takes.
BATCH_BYTES = 1 << 30


def _landing(spark: SparkSession, folder: str, schema: StructType, batch_bytes: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(folder)


def reasons_by_region_stream(spark: SparkSession, folder: str, schema: StructType, table_path: str,
                             checkpoint: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Process the migration-record files landed in ``folder`` so far and return
    the running (Region, razon, count) table."""
    stream = _landing(spark, folder, schema, batch_bytes).select(region_column().alias("Region"), "razon")
    run_counts(spark, stream, ["Region", "razon"], [F.count(F.lit(1)).alias("count")], table_path, checkpoint)
    return read_counts(spark, table_path).select("Region", "razon", F.col("count").cast("bigint"))


def line_quality_stream(spark: SparkSession, folder: str, schema: StructType, table_path: str,
                        checkpoint: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Process the landed-line files in ``folder`` so far and return the running
    per-file header / valid / bad counts."""
    kind = line_kind(CSV_HEADER, CSV_KINDS)
    stream = _landing(spark, folder, schema, batch_bytes).select("file_name", "received_at", kind.alias("kind"))
    aggs = [
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("kind") == "header").alias("n_headers"),
        F.count_if(F.col("kind") == "valid").alias("n_valid"),
        F.count_if(F.col("kind") == "bad").alias("n_bad"),
        F.min("received_at").alias("received_at"),
    ]
    run_counts(spark, stream, ["file_name"], aggs, table_path, checkpoint)
    return read_counts(spark, table_path).select(
        "file_name", *[F.col(c).cast("bigint") for c in ("n_lines", "n_headers", "n_valid", "n_bad")], "received_at")
