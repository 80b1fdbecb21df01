"""Text and CSV files as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line) for every line of the text files at ``path``.

    Lines end at a line feed; a carriage return before it stays, as
    :func:`cuadro.sources.csv_lines.strip_cr` and the parsers expect."""
    return spark.read.text(path, lineSep="\n").select(F.col("_metadata.file_name").alias("file_name"),
                                                      F.col("value").alias("line"))


def read_csv(spark: SparkSession, path: str, schema: str | None = None, encoding: str = "UTF-8",
             rejected: str | None = None) -> DataFrame:
    """A typed table from CSV files that start with a header line.

    Fields may be quoted, empty fields are null, and lines may end in a line
    feed, a carriage return or both.  Without ``schema`` one pass over the files
    infers the types; with it, a line that does not fit raises an error, or is kept
    whole in the text column ``rejected`` where one is named (null for good lines)."""
    if rejected is None:
        return spark.read.csv(path, schema=schema, header=True, inferSchema=schema is None, encoding=encoding,
                              enforceSchema=False, mode="FAILFAST")
    if schema is None:
        raise ValueError("lines can only be rejected by a schema")
    return spark.read.csv(path, schema=f"{schema}, `{rejected}` string", header=True, encoding=encoding, mode="PERMISSIVE",
                          columnNameOfCorruptRecord=rejected)
