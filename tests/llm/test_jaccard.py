"""Near-duplicate groups against all pairs."""

from __future__ import annotations

import pytest

from cuadro.llm import jaccard
from tests.llm.conftest import make_text


def shingle_set(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\x0b", " ")
             .replace("\t", " ").replace("\n", " ").split(" ") if w]
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def by_all_pairs(texts):
    sets = {i: shingle_set(t) for i, t in texts.items()}
    group = {i: i for i in texts}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in texts:
        for b in texts:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {i: (len(sets[i]), root(i)) for i in texts}


def found(docs):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.near_duplicates(docs).collect()}


def edited(rng, text, changes):
    words = text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = make_text(rng, 1)
    return " ".join(words)


def test_groups_of_edited_copies(docs_of, rng):
    texts, passage = {}, make_text(rng, 60)
    for _ in range(12):
        base = make_text(rng, rng.choice([8, 40, 150, 300]))
        if rng.random() < 0.5:
            base = passage + " " + base
        for _ in range(rng.choice([1, 2, 5, 25])):
            texts[len(texts)] = edited(rng, base, rng.randint(0, max(1, len(base.split()) // 25)))
    for _ in range(40):
        texts[len(texts)] = passage + " " + make_text(rng, rng.randint(5, 80))
    texts |= {len(texts) + k: t for k, t in enumerate(
        [None, "", " \n\t", "one two", "ONE two", "one  two", "É a b c d", "é a b c d", "a b a b a b a b a b", "x" * 30_000])}
    assert found(docs_of(texts)) == by_all_pairs(texts)


@pytest.mark.parametrize("step", [4, 12])
def test_chains_drift_away_from_their_start(docs_of, rng, step):
    """Each text is the one before moved on by some words, so a group is far wider than a link."""
    words = make_text(rng, 900).split()
    texts = {k: " ".join(words[k * step:k * step + 100]) for k in range(60)}
    assert found(docs_of(texts)) == by_all_pairs(texts)


def test_similarity_of_exactly_three_quarters_links(docs_of):
    words = [f"w{k}" for k in range(40)]
    texts = {1: " ".join(words[:10]), 2: " ".join(words[:12]), 3: " ".join(words[:13]),
             10: " ".join(words[20:31]), 11: " ".join(words[21:32])}
    assert by_all_pairs(texts)[2] == (8, 1)
    assert found(docs_of(texts)) == by_all_pairs(texts)


def test_texts_that_are_mosaics_of_the_same_passages(docs_of, rng):
    """Every shingle is shared with others, but few texts link."""
    pieces = [make_text(rng, 30) for _ in range(12)]
    texts = {k: " ".join(rng.sample(pieces, 5)) for k in range(120)}
    assert found(docs_of(texts)) == by_all_pairs(texts)


def test_copies_beside_a_text_that_holds_their_passage_too(docs_of, rng):
    """The first text of each group shares all rare shingles of the two copies but links with neither."""
    texts, footer = {}, make_text(rng, 50)
    for _ in range(8):
        words = make_text(rng, 100).split()
        copies = [" ".join([*words[:k], make_text(rng, 1), *words[k + 1:]]) for k in (20, 60)]
        for text in (" ".join(words) + " " + footer, *copies, " ".join(words[:96]) + " " + make_text(rng, 300)):
            texts[len(texts)] = text
    groups = by_all_pairs(texts)
    assert all(groups[k][1] == k - k % 4 + (1, 1, 1, 3)[k % 4] for k in texts if k % 4)
    assert found(docs_of(texts)) == groups


def test_odd_rows(docs_of, rng):
    a, b = make_text(rng, 30), make_text(rng, 30)
    docs = docs_of([(5, a), (5, b), (2, b), (9, a), (9, a), (None, a), (None, None), (7, None)], extra=["size", "node"])
    rows = sorted(map(tuple, jaccard.near_duplicates(docs).collect()), key=str)
    assert rows == sorted([(5, 26, 2), (5, 26, 2), (2, 26, 2), (9, 26, 2), (9, 26, 2), (None, 26, None), (None, 0, None),
                           (7, 0, 7)], key=str)
    kept = jaccard.keep_one_each(docs, jaccard.near_duplicates(docs))
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == [2, 7, None, None]
    assert found(docs_of([])) == {}


@pytest.mark.parametrize("size", range(1, 400))
def test_seed_counts_hold_for_every_partner(size):
    """The bounds that let a document leave early, for all sizes a partner may have."""
    for other in range(size, 4 * size // 3 + 2):
        common = max(jaccard.least_overlap(size), jaccard.least_overlap(other))
        if common <= size:
            both = min(-(-size // jaccard.EXTRA), -(-other // jaccard.EXTRA))
            assert size - common + both <= jaccard.seed_count(size)
            assert other - common + both <= jaccard.seed_count(other)
            assert all(both >= -(-jaccard.least_overlap(n) // jaccard.EXTRA) for n in (size, other))
