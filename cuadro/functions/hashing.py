"""Seeded, engine-independent row hashes.

A row's hash is the first 8 hex digits of ``md5('<seed>:' + key)`` read as an
unsigned 32-bit integer.  It depends only on the key text, so a split made with
it is reproducible across runs, partitionings and engines, and every row that
shares a key lands on the same side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = float(2**32)


def seeded_hash32(key: Column | str, seed: int = 42) -> Column:
    """Unsigned 32-bit hash of ``key`` (as text) under ``seed``, as a bigint."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def seeded_unit_hash(key: Column | str, seed: int = 42) -> Column:
    """The seeded hash scaled to [0, 1)."""
    return seeded_hash32(key, seed) / F.lit(TWO_POW_32)
