"""Small corpora with odd rows; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SYLLABLES = "ra to mi len sor ka vi du pel no gra ste fi mon tu bar ce lo win das".split()


def make_text(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def docs_of(spark):
    """A documents table from {id: text} or a list of (id, text)."""

    def build(texts, extra=()):
        rows = texts.items() if isinstance(texts, dict) else texts
        df = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], DOCS)
        for name in extra:
            df = df.selectExpr("*", f"'clash' AS `{name}`")
        return df

    return build


@pytest.fixture
def rng():
    return random.Random(5)
