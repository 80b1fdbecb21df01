"""The keep-latest snapshot table: merges are idempotent and corrections win."""

from __future__ import annotations

from pyspark.sql import functions as F

from cuadro.operators.tables import merge_latest, read_current
from cuadro.session import new_work_path


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_is_idempotent_and_keeps_the_latest(spark):
    path = new_work_path(spark, "merge_test")
    first = spark.createDataFrame([("a", 1, "x"), ("b", 1, "y"), ("b", 1, "y")], "id string, t long, v string") \
        .withColumn("t", F.timestamp_seconds("t"))
    once = _rows(merge_latest(spark, path, first, "id", "t"))
    assert once == _rows(merge_latest(spark, path, first, "id", "t"))
    again = _rows(merge_latest(spark, path, read_current(spark, path), "id", "t"))
    assert once == again
    correction = spark.createDataFrame([("a", 5, "z")], "id string, t long, v string").withColumn("t", F.timestamp_seconds("t"))
    merged = {r["id"]: r["v"] for r in merge_latest(spark, path, correction, "id", "t").collect()}
    assert merged == {"a": "z", "b": "y"}
