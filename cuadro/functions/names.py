"""Names of places as people type them: outer blanks, letter case and composed
or decomposed accents vary; accents themselves matter."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def trimmed(c: Column | str) -> Column:
    """The text without surrounding white space."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def name_key(c: Column | str) -> Column:
    """Equal for names that differ in case or accent form only."""

    @F.pandas_udf("string")
    def key(names: pd.Series) -> pd.Series:
        compose = lambda text: unicodedata.normalize("NFC", text)
        return names.map({name: compose(compose(name).casefold()) for name in names.dropna().unique()})

    return key(c)


def usual_spelling(count: Column | str, spelling: Column | str) -> Column:
    """Aggregate: the spelling with the largest count, ties by code point."""
    count, spelling = (F.col(c) if isinstance(c, str) else c for c in (count, spelling))
    return F.min(F.struct((-count).alias("order"), spelling.alias("spelling")))["spelling"]
