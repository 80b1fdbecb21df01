"""Scalar column expressions: missing values, category maps, banding and
number recognition in raw text."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that a strict reader accepts as an integer / a finite decimal number:
# optional surrounding blanks and sign, no thousands marks, no NaN or infinity.
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NULL where a floating value is NaN, so aggregates skip it as missing."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def map_categories(c: Column | str, mapping: Mapping[str, str], default: str) -> Column:
    """Exact-match lookup of a short, fixed mapping; misses and NULL get ``default``.

    For a lookup table that grows with the data, join it instead (broadcast
    only when its size is checked)."""
    c = _col(c)
    expr = None
    for key, value in mapping.items():
        expr = F.when(c == F.lit(key), F.lit(value)) if expr is None else expr.when(c == F.lit(key), F.lit(value))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def threshold_bands(c: Column | str, upper_bounds: Sequence[float], labels: Sequence[str],
                    missing: str | None = None) -> Column:
    """Right-closed bands: ``labels[i]`` for values <= ``upper_bounds[i]``; the last
    label takes everything above the last bound.  NULL gets ``missing``."""
    if len(labels) != len(upper_bounds) + 1:
        raise ValueError("need one more label than bounds")
    c = _col(c)
    expr = F.when(c.isNull(), F.lit(missing))
    for bound, label in zip(upper_bounds, labels):
        expr = expr.when(c <= F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def is_integer_text(c: Column | str) -> Column:
    """True when the text is an integer that fits a bigint."""
    c = _col(c)
    return c.rlike(INTEGER_PATTERN) & F.trim(c).try_cast("bigint").isNotNull()


def is_decimal_text(c: Column | str) -> Column:
    """True when the text is a finite decimal number."""
    c = _col(c)
    number = F.trim(c).try_cast("double")
    return c.rlike(DECIMAL_PATTERN) & number.isNotNull() & (F.abs(number) < float("inf"))
