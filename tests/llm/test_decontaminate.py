"""Benchmark copies, exact and edited, and alignment against a plain version."""

from __future__ import annotations

import numpy as np
import pytest

from cuadro.llm import decontaminate as dc
from tests.llm.conftest import make_text


def align(a, b):
    """Local alignment cell by cell."""
    best, above = 0, [0] * (len(b) + 1)
    for x in a:
        here = [0]
        for k, y in enumerate(b):
            here.append(max(0, above[k] + (1 if x == y else -1), above[k + 1] - 1, here[k] - 1))
        best, above = max(best, *here), here
    return best / len(a)


def test_alignment_equals_the_plain_version():
    draw = np.random.default_rng(3)
    pairs = [(draw.integers(5, 9, draw.integers(1, 12)).astype(np.uint64),
              draw.integers(5, 9, draw.integers(1, 25)).astype(np.uint64)) for _ in range(300)]
    got = dc.alignment_scores([a for a, _ in pairs], [b for _, b in pairs])
    assert got == pytest.approx([align(a, b) for a, b in pairs])


def test_only_words_of_the_benchmark_are_told_apart():
    block = dc.ItemBlock([(1, "Straße nach_Norden"), (2, "don't go -- North")])
    for text in ("Go north, dont stop: STRASSE straße", "ir al Norden — straße, nach-norden", "-- _", ""):
        codes, read = dc.word_codes(text), block.read(text)
        known = np.isin(codes, np.concatenate(block.codes))
        assert (read == np.where(known, codes, dc.OTHER_WORD)).all()


def test_no_alignment_exceeds_its_bound():
    draw = np.random.default_rng(4)
    for _ in range(300):
        item, window = (draw.integers(5, 15, draw.integers(1, n)).astype(np.uint64) for n in (12, 25))
        assert align(item, window) <= dc.score_bound(item, window)


@pytest.mark.parametrize("same, score", [
    # Every fifth word replaced: all runs stand alone.
    (lambda k: k % 5 != 4, 0.625),
    # One run of four words, then never more than three.
    (lambda k: k < 4 or k % 4, 0.55),
])
def test_edited_copies_do_not_count_against_each_other(spark, docs_of, rng, same, score):
    item = make_text(rng, 40).split()
    copy = " ".join(w if same(k) else f"new{k}" for k, w in enumerate(item))
    texts = {k: f"{make_text(rng, 30)} {copy if k < 20 else ''} {make_text(rng, 30)}" for k in range(40)}
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string")
    rows = {r["doc_id"]: r["score"] for r in dc.find_benchmark_copies(docs_of(texts), benchmark).collect()}
    assert rows == {k: pytest.approx(score) for k in range(20)}


def test_a_common_phrase_is_no_copy_of_a_short_item(spark, docs_of, rng):
    item = make_text(rng, 8)
    phrase = " ".join(item.split()[:4])
    texts = {k: f"{make_text(rng, 20)} {phrase} {make_text(rng, 20)}" for k in range(10)} | {10: item}
    benchmark = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    assert [tuple(r) for r in dc.find_benchmark_copies(docs_of(texts), benchmark).collect()] == [(10, 1, 1.0)]


@pytest.fixture
def corpus(rng):
    items = [(k, make_text(rng, rng.randint(25, 60))) for k in range(12)]
    texts, leaks = {}, set()
    for doc_id in range(150):
        words = make_text(rng, rng.randint(30, 300)).split()
        for item, text in rng.sample(items, rng.choice([0, 0, 1, 2])):
            copy = text.split()
            for _ in range(rng.choice([0, 0, len(copy) // 10])):
                copy[rng.randrange(len(copy))] = make_text(rng, 1)
            at = rng.randint(0, len(words))
            words[at:at] = copy if rng.random() < 0.7 else [w.upper() + "," for w in copy]
            leaks.add((doc_id, item))
        texts[doc_id] = " ".join(words)
    return items, texts, leaks


@pytest.mark.parametrize("block_words", [dc.BLOCK_WORDS, 100])
def test_leaks_are_found_and_clean_documents_left_alone(spark, docs_of, corpus, block_words):
    items, texts, leaks = corpus
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = dc.find_benchmark_copies(docs_of(texts), benchmark, block_words=block_words)
    rows = {(r["doc_id"], r["item_id"]): r["score"] for r in found.collect()}
    # A second copy put into the middle of a first one may leave less than the least score of it.
    assert set(rows) <= leaks and len(rows) >= 0.95 * len(leaks)
    whole = {(d, i) for d, i in leaks if dict(items)[i] in texts[d]}
    assert all(rows[pair] == 1 for pair in whole)
    kept = dc.drop_benchmark_copies(docs_of(texts, extra=["item_id"]), found)
    assert {r["doc_id"] for r in kept.collect()} == set(texts) - {d for d, _ in rows}


def test_odd_rows(spark, docs_of, rng):
    text = make_text(rng, 30)
    benchmark = spark.createDataFrame([(1, text), (1, text), (2, None), (None, text), (3, "too short"), (4, "")],
                                      "item_id bigint, text string")
    docs = docs_of([(1, text), (1, text), (2, None), (None, text), (3, ""), (4, "too short"), (5, "word " * 30_000 + text)],
                   extra=["item_id", "score"])
    rows = {tuple(r) for r in dc.find_benchmark_copies(docs, benchmark).collect()}
    assert rows == {(1, 1, 1.0), (None, 1, 1.0), (5, 1, 1.0)}
    kept = dc.drop_benchmark_copies(docs, dc.find_benchmark_copies(docs, benchmark))
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == [2, 3, 4, None]
    assert dc.find_benchmark_copies(docs_of([]), benchmark).count() == 0
    assert dc.find_benchmark_copies(docs, benchmark.limit(0)).count() == 0


def test_every_copy_is_found_however_many_there_are(spark, docs_of, rng):
    """All pairs of document and item against the alignment alone, with exact copies of
    a short item and copies with every fourth word replaced in several documents."""
    short, long = make_text(rng, 4), make_text(rng, 40)
    edited = " ".join(f"new{k}" if k % 4 == 3 else w for k, w in enumerate(long.split()))
    middle = {k: [short, edited, "", long][k % 4] for k in range(32)}
    texts = {k: f"{make_text(rng, 25)} {copy} {make_text(rng, 25)}" for k, copy in middle.items()}
    items = {1: short, 2: long}
    want = {(d, i) for d, text in texts.items() for i, item in items.items()
            if dc.alignment_scores([dc.word_codes(item)], [dc.word_codes(text)])[0] >= dc.LEAST_SCORE}
    assert want == {(d, 1) for d in range(0, 32, 4)} | {(d, 2) for d in range(32) if d % 4 in (1, 3)}
    benchmark = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    found = dc.find_benchmark_copies(docs_of(texts), benchmark)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == want
