"""Fingerprints against the similarity they estimate."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from cuadro.llm.fingerprints import add_fingerprint, likeness, sample_text
from tests.llm.conftest import make_text


def similarity(a: str, b: str) -> float:
    a, b = ({w: n * len(w) for w, n in Counter(t.lower().split()).items()} for t in (a, b))
    words = a.keys() | b.keys()
    return sum(min(a.get(w, 0), b.get(w, 0)) for w in words) / sum(max(a.get(w, 0), b.get(w, 0)) for w in words)


def test_agreeing_samples_estimate_the_similarity(rng):
    errors = []
    for k in range(300):
        words = make_text(rng, 60).split()
        other = words[:k % 60] + make_text(rng, 60 - k % 60).split() + words[:k % 7] * 2
        a, b = " ".join(words), " ".join(other)
        errors.append((sample_text(a) == sample_text(b)).mean() - similarity(a, b))
    assert abs(np.mean(errors)) < 0.015
    assert np.sqrt(np.mean(np.square(errors))) < 0.065


def test_long_texts_in_blocks_and_order_of_words(rng):
    words = make_text(rng, 5000).split()
    shuffled = words[:]
    rng.shuffle(shuffled)
    assert (sample_text(" ".join(words)) == sample_text("\n".join(shuffled))).all()


def test_columns_and_odd_texts(spark, docs_of):
    docs = docs_of([(1, "Uno dos tres"), (1, "uno  DOS tres"), (2, None), (3, ""), (4, " \n"), (None, "¿¡ñ? 你好"), (5, "x" * 100_000)],
                   extra=["fingerprint", "words"])
    marked = add_fingerprint(docs).collect()
    marks = [r["fingerprint"] for r in marked]
    assert len(marked) == 7 and marked[0]["words"] == "clash"
    assert marks[0] == marks[1] and marks[2:5] == ["", "", ""] and "" not in (marks[5], marks[6])
    pairs = spark.createDataFrame([(marks[0], marks[1]), (marks[0], ""), ("", ""), (marks[0], None)], "a string, b string")
    assert [r[0] for r in pairs.select(likeness("a", "b")).collect()] == [1.0, 0.0, 1.0, None]
    assert add_fingerprint(docs.limit(0)).count() == 0


def test_likeness_of_columns(spark, docs_of, rng):
    text = make_text(rng, 200)
    docs = add_fingerprint(docs_of({1: text, 2: text + " fin"})).select("doc_id", "fingerprint")
    both = docs.where("doc_id = 1").crossJoin(docs.where("doc_id = 2").withColumnRenamed("fingerprint", "other"))
    assert both.select(likeness("fingerprint", "other")).first()[0] == pytest.approx(1, abs=0.1)
