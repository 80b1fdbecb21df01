"""Identifiers against plain regular expressions, and disguised ones.

All addresses and numbers are made up for the tests."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cuadro.llm import pii

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def by_patterns(text):
    """The plain patterns and their conditions, written out."""
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = [True, all(int(p) <= 255 for p in m[0].split(".")) if kind == 1 else True,
                    13 <= len(digits) <= 19 and sum(
                        d if k % 2 == 0 else 2 * d - 9 * (d > 4)
                        for k, d in enumerate(map(int, reversed(digits)))) % 10 == 0, 9 <= len(digits) <= 15][kind]
            if good:
                found.append((kind, *m.span()))
    return found


@settings(max_examples=1500, deadline=None)
@given(st.text(alphabet="0123456789 .-+()@ab%é\n", max_size=50))
def test_plain_spans_of_any_text(text):
    assert pii.plain_spans(text) == by_patterns(text)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(["a.b@c.de", "10.0.255.1", "4111 1111 1111 1111", "+1 (487) 555-7209", "@", ".", " ", "-",
                                 "256.1.1.1", "x", "+", "007.1.1.1"]), max_size=8).map("".join))
def test_plain_spans_of_joined_identifiers(text):
    assert pii.plain_spans(text) == by_patterns(text)


@pytest.mark.parametrize("text, kind, found", [
    ("write to john [at] example [dot] com now", "email", "john [at] example [dot] com"),
    ("write to john at example dot com now", "email", "john at example dot com"),
    ("mail jоhn@exаmple.com", "email", "jоhn@exаmple.com"),
    ("mail john＠example．com", "email", "john＠example．com"),
    ("mail jo​hn@example.com!", "email", "jo​hn@example.com"),
    ("call plus four nine three zero one two three four five six, ok", "phone",
     "plus four nine three zero one two three four five six"),
    ("card four one one one 1111 1111 1111", "card", "four one one one 1111 1111 1111"),
    ("host 10 [dot] 0 [dot] 0 [dot] 7", "ip", "10 [dot] 0 [dot] 0 [dot] 7"),
])
def test_disguised_identifiers_map_back_to_the_source(text, kind, found):
    spans = [(pii.KINDS[k], text[a:b]) for k, a, b, disguised in pii.find_spans(text) if disguised]
    assert (kind, found) in spans


@pytest.mark.parametrize("text", ["", "We met at noon; the dot was red.", "one two three go", "Überall (at last) é à ñ",
                                  "Привет, как дела", "at 5 dot com", "un deux trois soleil"])
def test_clean_texts_have_no_spans(text):
    assert pii.find_spans(text) == [] and pii.masked(text) == text


def test_columns(docs_of):
    texts = [(1, "x a@b.co y 10.1.1.1"), (2, None), (2, ""), (None, "a@b.co"), (3, "9" * 50_000 + "@" * 50_000)]
    docs = docs_of(texts, extra=["spans", "kind"])
    rows = {(r["doc_id"], k): r["spans"] for k, r in enumerate(pii.find_personal_data(docs).orderBy("doc_id").collect())}
    assert [[s["kind"] for s in spans] for spans in rows.values()] == [["email"], ["email", "ip"], [], [], []]
    masked = pii.mask_personal_data(docs)
    assert masked.columns == docs.columns and masked.dtypes == docs.dtypes
    found = {(r["doc_id"], r["text"]) for r in masked.where("doc_id IS NULL OR doc_id < 3").collect()}
    assert found == {(1, "x [EMAIL] y [IP]"), (2, None), (2, ""), (None, "[EMAIL]")}
