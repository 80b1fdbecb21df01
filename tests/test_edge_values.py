"""Values at the edge of what parsing, merging and iteration accept."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import functions as F

from cuadro.functions.columns import is_decimal_text
from cuadro.operators.dedupe import latest_per_key
from cuadro.operators.graph import connected_components
from cuadro.plans import climate
from cuadro.sources.csv_lines import strip_cr


def test_one_carriage_return_is_stripped(spark):
    lines = spark.createDataFrame([("a\r",), ("a\r\r",), ("a",), ("\r",)], "line string")
    assert [r[0] for r in lines.select(strip_cr("line")).collect()] == ["a", "a\r", "a", ""]


def test_decimals_must_be_finite(spark):
    texts = spark.createDataFrame([("1e999",), ("-1e999",), ("1.5",), ("-2e3",)], "t string")
    assert [r[0] for r in texts.select(is_decimal_text("t")).collect()] == [False, False, True, True]


def test_latest_report_does_not_depend_on_the_session_zone(spark):
    """02:30 does not exist in New York on the day clocks go forward."""
    rows = [("a", datetime(2024, 3, 10, 2, 30), "early"), ("a", datetime(2024, 3, 10, 3, 10), "late")]
    df = spark.createDataFrame(rows, "id string, t timestamp_ntz, v string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [r["v"] for r in latest_per_key(df, "id", "t").collect()] == ["late"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(600).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    assert connected_components(edges).agg(F.min("component"), F.max("component"), F.count("*")).first() == (0, 0, 601)


def test_bands_unseen_in_training_are_scored(spark, sf001):
    table = climate.model_table(spark, sf001)
    gone = table.rows.where("part = 'test' AND band IS NOT NULL").first()["band"]
    scored, labels = climate._tree_scores(replace(table, rows=table.rows.where((F.col("part") == "test") | (F.col("band") != gone))))
    assert gone not in labels
    assert scored.count() == table.rows.where("part = 'test'").count()
    assert scored.where(F.col("actual") == gone).count() > 0
