"""Jobs over large tables give each task a bounded number of rows."""

from __future__ import annotations

import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from cuadro.operators.tables import task_count
from cuadro.plans import migration


@pytest.fixture
def tables(spark, tmp_path):
    """200 migration records of two reasons, one of them twice, and no landed lines."""
    ids = spark.range(200).withColumn("id", F.col("id").cast("string")).unionByName(spark.createDataFrame([("7",)], "id string"))
    number = F.col("id").cast("int")
    ids.select("id", F.when(number % 2 == 0, " siria").otherwise("Siria").alias("origen"), F.lit("Chile").alias("destino"),
               F.when(number % 3 == 0, "Laboral").otherwise("Familiar").alias("razon"),
               (F.xxhash64("id") % 2 == 0).cast("int").alias("label"),
               *[(F.abs(F.xxhash64("id", F.lit(c))) % 100).cast("double").alias(c) for c in migration.SOCIO_ECONOMIC]
               ).write.parquet(f"{tmp_path}/migration_records.parquet")
    spark.createDataFrame([], "file_name string, line_no bigint, line string, received_at timestamp_ntz").write.parquet(
        f"{tmp_path}/migration_csv_lines.parquet")
    return str(tmp_path)


def test_tasks_grow_with_the_rows():
    assert [task_count(n, 10) for n in (None, 0, 10, 11, 1000)] == [1, 1, 1, 2, 100]


def test_cases_of_countries_are_counted_in_as_many_tasks_as_rows_need(spark, tables, monkeypatch):
    monkeypatch.setattr(migration, "task_count", lambda n: task_count(n, 30))
    ranked = migration.main_countries(spark, tables)
    assert ", 14), REPARTITION_BY_NUM" in ranked._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, ranked.collect())) == [("destino", "Chile", 201, 200, 1), ("origen", "Siria", 201, 200, 1)]


def test_the_model_of_landed_lines_trains_in_as_many_tasks_as_rows_need(spark, tables, monkeypatch):
    fit, parts = Pipeline.fit, []
    monkeypatch.setattr(migration, "task_count", lambda n: task_count(n, 2))
    monkeypatch.setattr(Pipeline, "fit", lambda self, df: parts.append(df.rdd.getNumPartitions()) or fit(self, df))
    assert migration.score_landed_lines(spark, tables).count() == 0
    assert parts == [101]
