"""Spelling groups against comparing every two words."""

from __future__ import annotations

from collections import Counter

import pytest

from cuadro.llm import spelling


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def expected(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= 2 * counts[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def made_up_words(rng, count: int) -> dict[str, int]:
    """Words of few letters, so that many are one letter apart."""
    words = {"".join(rng.choices("abcñé", k=rng.randint(5, 8))) for _ in range(count)}
    return {word: rng.choice([3, 3, 4, 6, 7, 12, 30, 80]) for word in sorted(words)}


def test_equals_comparing_all_words(docs_of, rng):
    counts = made_up_words(rng, 400)
    texts = [" ".join([word] * n) for word, n in counts.items()]
    got = spelling.group_spellings(docs_of(enumerate(texts), extra=["word", "n"]))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in got.collect()} == expected(counts)


@pytest.mark.parametrize("region_words", [7, 50])
def test_large_regions_are_searched_in_parts(spark, rng, region_words):
    counts = made_up_words(rng, 300)
    words = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    found = {r["word"]: r["n_near"] for r in spelling.near_words(words, region_words=region_words).collect()}
    assert found == {w: k for w in counts if (k := sum(one_apart(w, v) for v in counts))}


def test_bit_slices_find_each_kind_of_error():
    words = ["casas", "cosas", "casa", "casass", "xcasas", "csaas", "casas"[::-1]]
    near = spelling.BitSlices(words).one_apart("casas")
    assert [w for k, w in enumerate(words) if near >> k & 1] == ["cosas", "casa", "casass", "xcasas"]


def test_odd_texts(docs_of):
    docs = docs_of([(1, "Árbol árbol ÁRBOL arbol"), (1, "Árbol arbol arbol-arbol_arbol"), (None, None), (2, ""), (3, "1234567 abcd " * 9),
                    (4, "largo" * 20_000)])
    counts = Counter({r["word"]: r["n"] for r in spelling.count_words(docs, fewest=1).collect()})
    assert counts == {"Árbol": 3, "árbol": 1, "arbol": 5, "largo" * 20_000: 1}
    assert spelling.group_spellings(docs.limit(0)).count() == 0
