"""Raw CSV lines as they land: header removal, validation, parsing and type
inference, all as column expressions over a table of lines.

A table of lines has at least a ``line`` string column (and usually the file
name and line number).  Fields are split on every comma with empty fields
kept; there is no quoting.  Field kinds are ``"text"``, ``"int"`` (bigint) and
``"decimal"`` (double).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadro.functions.columns import is_decimal_text, is_integer_text

SPARK_TYPE = {"text": "string", "int": "bigint", "decimal": "double"}


def strip_cr(line: Column | str = "line") -> Column:
    """The line without one trailing carriage return."""
    line = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(line, "\r\\z", "")


def split_fields(line: Column) -> Column:
    """Every comma separates two fields; empty fields are kept."""
    return F.split(line, ",", -1)


def header_of_first_file(lines: DataFrame, file_col: str = "file_name", line_no_col: str = "line_no") -> str | None:
    """Text of line 1 of the file whose name sorts first (one scalar to the driver)."""
    row = (
        lines.where(F.col(line_no_col) == 1)
        .agg(F.min_by(strip_cr("line"), F.col(file_col)).alias("header"))
        .first()
    )
    return None if row is None else row["header"]


def drop_header_lines(lines: DataFrame, header: str) -> DataFrame:
    """Every line equal to ``header`` (after one trailing CR is removed) goes,
    wherever it stands; all other lines stay as stored."""
    return lines.where(strip_cr("line") != F.lit(header))


def _field_ok(field: Column, kind: str) -> Column:
    if kind == "int":
        return is_integer_text(field)
    if kind == "decimal":
        return is_decimal_text(field)
    return F.lit(True)


def line_kind(header: str, kinds: Sequence[str]) -> Column:
    """'header', 'valid' or 'bad' for each line.

    A line is valid when it has exactly ``len(kinds)`` fields and every numeric
    field parses; blank lines and anything else are bad."""
    text = strip_cr("line")
    fields = split_fields(text)
    checks = [_field_ok(F.get(fields, i), k) for i, k in enumerate(kinds) if k != "text"]
    valid = F.size(fields) == len(kinds)
    for check in checks:
        valid = valid & check
    return (
        F.when(text == F.lit(header), F.lit("header"))
        .when(F.size(fields) != len(kinds), F.lit("bad"))
        .when(valid, F.lit("valid"))
        .otherwise(F.lit("bad"))
    )


def parsed_columns(names: Sequence[str], kinds: Sequence[str], strict: bool = False) -> list[Column]:
    """Typed columns from the fields of ``line``.

    ``strict`` raises on a wrong field count or a bad number, as a row parser
    would; otherwise bad values become NULL (filter on :func:`line_kind` first)."""
    text = strip_cr("line")
    fields = split_fields(text)
    out = []
    for i, (name, kind) in enumerate(zip(names, kinds)):
        if strict:
            field = F.when(
                F.size(fields) != len(kinds),
                F.raise_error(F.concat(F.lit(f"expected {len(kinds)} fields, got "),
                                       F.size(fields).cast("string"), F.lit(": "), text)),
            ).otherwise(F.get(fields, i))
        else:
            field = F.get(fields, i)
        if kind == "text":
            out.append(field.alias(name))
        elif strict:
            out.append(F.trim(field).cast(SPARK_TYPE[kind]).alias(name))
        else:
            out.append(F.trim(field).try_cast(SPARK_TYPE[kind]).alias(name))
    return out


def parse_lines(lines: DataFrame, names: Sequence[str], kinds: Sequence[str], header: str | None = None,
                keep: Sequence[str] = (), strict: bool = True) -> DataFrame:
    """Turn a table of lines into typed, named columns.

    Header lines (when ``header`` is given) are dropped first.  With ``strict``
    the job fails on the first malformed line, like a hand-written row parser;
    otherwise only valid lines are kept."""
    if header is not None:
        lines = drop_header_lines(lines, header)
    if not strict:
        lines = lines.where(line_kind(header or "", kinds) == "valid")
    return lines.select(*[F.col(k) for k in keep], *parsed_columns(names, kinds, strict=strict))


def infer_csv_types(lines: DataFrame, names: Sequence[str], header: str) -> DataFrame:
    """The type a headered CSV reader infers for each column.

    Header and blank lines are skipped.  Field i belongs to column i; extra
    fields are ignored and missing ones are empty.  Over the non-empty values of
    a column: bigint if all are integers, else double if all are decimal
    numbers, else string (also for a column with no values).  One aggregate
    pass; returns (position, column_name, type)."""
    text = strip_cr("line")
    body = lines.select(text.alias("text")).where((F.col("text") != F.lit(header)) & (F.col("text") != F.lit("")))
    fields = split_fields(F.col("text"))
    aggs = []
    for i in range(len(names)):
        value = F.get(fields, i)
        present = value.isNotNull() & (value != F.lit(""))
        aggs += [
            F.count_if(present).alias(f"n{i}"),
            F.count_if(present & is_integer_text(value)).alias(f"i{i}"),
            F.count_if(present & is_decimal_text(value)).alias(f"d{i}"),
        ]
    counts = body.agg(*aggs)
    rows = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(name).alias("column_name"),
            F.when((F.col(f"n{i}") > 0) & (F.col(f"i{i}") == F.col(f"n{i}")), F.lit("bigint"))
            .when((F.col(f"n{i}") > 0) & (F.col(f"d{i}") == F.col(f"n{i}")), F.lit("double"))
            .otherwise(F.lit("string"))
            .alias("type"),
        )
        for i, name in enumerate(names)
    ]
    return counts.select(F.inline(F.array(*rows)))
