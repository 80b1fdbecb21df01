"""Reproducible train / test splits keyed on a row identifier.

Both splits use the seeded md5 hash of the key, so they do not depend on
partitioning, row order or the random generator, and all rows sharing a key
fall on the same side.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadro.functions.hashing import seeded_hash32, seeded_unit_hash
from cuadro.operators.ordering import row_index


def hash_split(df: DataFrame, key: str, test_share: float = 0.2, seed: int = 42, out: str = "part") -> DataFrame:
    """'test' where the key's unit hash is below ``test_share``; about that share."""
    return df.withColumn(out, F.when(seeded_unit_hash(key, seed) < test_share, F.lit("test")).otherwise(F.lit("train")))


def exact_split(df: DataFrame, key: str, test_share: float = 0.3, seed: int = 42, out: str = "part",
                n_rows: int | None = None) -> DataFrame:
    """Exactly ceil(test_share * n) test rows: those with the smallest (hash, key).

    The key must be unique.  The rank comes from a range-bucketed row index, so
    no single task sees every row."""
    n = df.count() if n_rows is None else n_rows
    n_test = math.ceil(Fraction(str(test_share)) * n)
    ranked = row_index(df.withColumn("_h", seeded_hash32(key, seed)), ["_h", key], out="_rank", n_rows=n)
    return ranked.withColumn(out, F.when(F.col("_rank") < n_test, F.lit("test")).otherwise(F.lit("train"))).drop("_h", "_rank")
