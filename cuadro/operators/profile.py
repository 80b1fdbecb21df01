"""Table profiles: shape, missing values, column listings and summary statistics.

Each profile is one aggregate over the table (one scan, partial aggregation in
every task) whose single result row is reshaped into one row per column or
per (statistic, column) with ``inline``.  NaN in floating columns counts as
missing wherever a statistic would otherwise be poisoned by it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuadro.operators.quantiles import exact_quantiles


def _is_floating(dt: T.DataType) -> bool:
    return isinstance(dt, (T.DoubleType, T.FloatType))


def _is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, T.NumericType)


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the columns with a numeric type, in table order."""
    return [f.name for f in df.schema if _is_numeric(f.dataType)]


def correlations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every two of ``cols`` over the rows that have both,
    with their number.  NULL below two rows and for a column constant there."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    aggs = []
    for k, (a, b) in enumerate(pairs):
        x, y = _clean(df, a).cast("double"), _clean(df, b).cast("double")
        x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
        varied = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        value = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
        aggs.append(F.struct(
            F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), F.count(x).alias("n"),
            F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), value))).alias("correlation")).alias(f"p{k}"))
    if not pairs:
        return df.sparkSession.createDataFrame([], "column_a string, column_b string, n bigint, correlation double")
    return df.agg(*aggs).select(F.inline(F.array(*(f"p{k}" for k in range(len(pairs))))))


def type_name(dt: T.DataType) -> str:
    """Spark's short type name; both timestamp kinds read as 'timestamp'."""
    return "timestamp" if isinstance(dt, (T.TimestampType, T.TimestampNTZType)) else dt.simpleString()


def _clean(df: DataFrame, name: str) -> Column:
    """The column with NaN turned into NULL."""
    c = F.col(name)
    return F.when(~F.isnan(c), c) if _is_floating(df.schema[name].dataType) else c


def _number_text(df: DataFrame, name: str, value: Column) -> Column:
    dt = df.schema[name].dataType
    if isinstance(dt, T.StringType):
        return value
    return value.cast("string")


def shape(df: DataFrame) -> DataFrame:
    """One row: n_rows (all rows, repeats included) and n_columns."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select("n_rows", F.lit(len(df.columns)).alias("n_columns"))


def null_counts(df: DataFrame) -> DataFrame:
    """(column_name, nulls): NULL, and NaN for floating columns, per column."""
    aggs = []
    for f in df.schema.fields:
        missing = F.col(f.name).isNull()
        if _is_floating(f.dataType):
            missing = missing | F.isnan(f.name)
        aggs.append(F.count_if(missing).alias(f"n{len(aggs)}"))
    counts = df.agg(*aggs)
    rows = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"n{i}").alias("nulls"))
            for i, f in enumerate(df.schema.fields)]
    return counts.select(F.inline(F.array(*rows)))


def column_info(df: DataFrame) -> DataFrame:
    """(position, column_name, type, non_null); NaN is a stored value here."""
    counts = df.agg(*[F.count(F.col(f.name)).alias(f"n{i}") for i, f in enumerate(df.schema.fields)])
    rows = [
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(type_name(f.dataType)).alias("type"), F.col(f"n{i}").alias("non_null"))
        for i, f in enumerate(df.schema.fields)
    ]
    return counts.select(F.inline(F.array(*rows)))


def describe(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """(statistic, column_name, value, value_text) for count, mean, stddev, min, max.

    Numbers go in ``value``; string minima and maxima go in ``value_text``
    (code-point order).  Mean and sample deviation are NULL for strings; the
    deviation is NULL below two values."""
    cols = list(cols) if cols is not None else [
        f.name for f in df.schema.fields if _is_numeric(f.dataType) or isinstance(f.dataType, T.StringType)
    ]
    aggs = []
    for i, c in enumerate(cols):
        v = _clean(df, c)
        numeric = _is_numeric(df.schema[c].dataType)
        aggs += [
            F.count(v).alias(f"c{i}"),
            (F.avg(v) if numeric else F.lit(None).cast("double")).alias(f"m{i}"),
            (F.stddev_samp(v) if numeric else F.lit(None).cast("double")).alias(f"s{i}"),
            F.min(v).alias(f"lo{i}"),
            F.max(v).alias(f"hi{i}"),
        ]
    stats = df.agg(*aggs)
    rows = []
    for i, c in enumerate(cols):
        numeric = _is_numeric(df.schema[c].dataType)
        for stat, col, text in [
            ("count", F.col(f"c{i}").cast("double"), None),
            ("mean", F.col(f"m{i}"), None),
            ("stddev", F.col(f"s{i}"), None),
            ("min", F.col(f"lo{i}").cast("double") if numeric else None, None if numeric else F.col(f"lo{i}")),
            ("max", F.col(f"hi{i}").cast("double") if numeric else None, None if numeric else F.col(f"hi{i}")),
        ]:
            rows.append(F.struct(
                F.lit(stat).alias("statistic"), F.lit(c).alias("column_name"),
                (col if col is not None else F.lit(None).cast("double")).alias("value"),
                (text if text is not None else F.lit(None).cast("string")).alias("value_text"),
            ))
    return stats.select(F.inline(F.array(*rows)))


QUARTILE_STATS = ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]


def quartile_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(statistic, column_name, value) for count, mean, std (sample), min, q25, q50,
    q75 and max of numeric columns, quartiles interpolated at (m - 1) * p.

    One aggregate for the moments plus the exact-quantile passes; statistics
    are NULL for a column without values."""
    spark = df.sparkSession
    aggs = []
    for i, c in enumerate(cols):
        v = _clean(df, c).cast("double")
        aggs += [F.count(v).alias(f"c{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}"),
                 F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    moments = df.agg(*aggs).first()
    quarts = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    rows = []
    for i, c in enumerate(cols):
        q = quarts[c]
        values = [float(moments[f"c{i}"]), moments[f"m{i}"], moments[f"s{i}"], moments[f"lo{i}"],
                  q[0.25], q[0.5], q[0.75], moments[f"hi{i}"]]
        rows += [(stat, c, None if v is None else float(v)) for stat, v in zip(QUARTILE_STATS, values)]
    return spark.createDataFrame(rows, "statistic string, column_name string, value double")


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column in table order: position, column_name, type, non_null,
    nulls (NaN counts as missing), mean and sample stddev of numbers, min and max
    as text (strings by code point, numbers in shortest round-trip form).
    Columns that are neither numbers nor strings get NULL statistics."""
    aggs = []
    fields = df.schema.fields
    for i, f in enumerate(fields):
        v = _clean(df, f.name)
        numeric = _is_numeric(f.dataType)
        text_like = numeric or isinstance(f.dataType, T.StringType)
        aggs += [
            F.count(v).alias(f"c{i}"),
            F.count_if(v.isNull()).alias(f"z{i}"),
            (F.avg(v) if numeric else F.lit(None).cast("double")).alias(f"m{i}"),
            (F.stddev_samp(v) if numeric else F.lit(None).cast("double")).alias(f"s{i}"),
            (_number_text(df, f.name, F.min(v)) if text_like else F.lit(None).cast("string")).alias(f"lo{i}"),
            (_number_text(df, f.name, F.max(v)) if text_like else F.lit(None).cast("string")).alias(f"hi{i}"),
        ]
    stats = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
            F.lit(type_name(f.dataType)).alias("type"),
            F.col(f"c{i}").alias("non_null"), F.col(f"z{i}").alias("nulls"),
            F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("stddev"),
            F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"),
        )
        for i, f in enumerate(fields)
    ]
    return stats.select(F.inline(F.array(*rows)))
