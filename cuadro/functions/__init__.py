"""Column expressions shared by the jobs.  All are built-in Spark functions, so
they stay inside whole-stage code generation."""

from cuadro.functions.columns import (
    is_decimal_text,
    is_integer_text,
    map_categories,
    nan_to_null,
    threshold_bands,
)
from cuadro.functions.hashing import seeded_hash32, seeded_unit_hash

__all__ = [
    "is_decimal_text",
    "is_integer_text",
    "map_categories",
    "nan_to_null",
    "seeded_hash32",
    "seeded_unit_hash",
    "threshold_bands",
]
