"""Token ids against the tokenizers library, and round trips."""

from __future__ import annotations

import zlib
from array import array

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cuadro.llm import bpe, token_files
from cuadro.llm.batches import WordCache, tokenizer_json
from cuadro.session import new_work_path

BYTE_SPEC, WORD_SPEC = tokenizer_json("byte_bpe_50k.json"), tokenizer_json("word_bpe_49k.json")
BYTES, WORDS = Tokenizer.from_str(BYTE_SPEC), Tokenizer.from_str(WORD_SPEC)
ODD = ["", " ", "\n\n  a", "don't I'LL we've", "naïve Ünï 漢字かな 🎉👩‍👩‍👧", "x<|endoftext|> y", "a b  c\x1c\x85d",
       "123456 7½ ²", "é é ́", "ΑΣ ΣΑΣ", "tab\tend ", "​﻿", "<|startoftext|>a"]


def ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


def check_bytes(text):
    packed = bpe.codec(BYTE_SPEC).encode(text)
    want = BYTES.encode(text, add_special_tokens=False).ids
    assert ids(packed) == want
    assert bpe.codec(BYTE_SPEC).decode(packed) == BYTES.decode(want, skip_special_tokens=False)


@pytest.mark.parametrize("text", ODD)
def test_byte_ids_and_text_equal_the_library(text):
    check_bytes(text)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.characters(exclude_categories=["Cs", "Cn"]), max_size=60))
def test_byte_ids_of_any_text(text):
    check_bytes(text)


@settings(max_examples=600, deadline=None)
@given(st.text(alphabet=st.characters(max_codepoint=255), max_size=30))
def test_byte_ids_of_latin_text(text):
    check_bytes(text)


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet="aehinorst", min_size=600, max_size=1500))
def test_long_words_are_encoded_in_windows(word):
    assert len(word) > bpe.codec(BYTE_SPEC).window
    check_bytes(word)


@pytest.mark.parametrize("word", ["a" * 5001, "=" * 3000, " " * 2500, "ab" * 1500, "é" * 900])
def test_long_runs(word):
    check_bytes(word)


def test_broken_bytes_decode_to_replacement_characters():
    codec = bpe.codec(BYTE_SPEC)
    half = array("I", [codec.single[0xE6], codec.single[0xBC]]).tobytes()
    assert codec.decode(half) == BYTES.decode(ids(half), skip_special_tokens=False)
    assert codec.decode(codec.encode("漢字" * 50), step=1) == "漢字" * 50


def test_lookahead_of_a_chain_of_merges():
    assert bpe.lookahead([]) == 0
    # Whether "a" joins "b" is settled once "c" and "d" behind "b" are known.
    assert bpe.lookahead([(b"c", b"d"), (b"b", b"c"), (b"a", b"b")]) == 3


def test_word_cache_forgets_and_stays_right():
    cache = WordCache(str.upper, most=3)
    assert [cache[w] for w in "abcabdefgabc"] == list("ABCABDEFGABC")
    assert len(cache) <= 3 and len(cache.old) <= 3
    cache.forget()
    assert not cache and not cache.old and cache["a"] == "A"


@pytest.mark.parametrize("text", ODD)
def test_chunks_give_the_ids_of_the_whole_text(text):
    got = ids(token_files.encoder(WORD_SPEC).encode(text))
    assert got == WORDS.encode(text, add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.characters(exclude_categories=["Cs", "Cn"]), max_size=60))
def test_chunks_of_any_text(text):
    test_chunks_give_the_ids_of_the_whole_text(text)


def test_documents_round_trip(docs_of):
    texts = [(1, "Hello there, you."), (2, None), (2, ""), (None, "no id"), (3, "w" * 40_000), (3, "w" * 40_000)]
    coded = bpe.encode_documents(docs_of(texts, extra=["ids", "decoded"]), BYTE_SPEC, decode=True)
    key = lambda r: (str(r[0]), r[1])
    assert sorted(((r["doc_id"], r["decoded"]) for r in coded.collect()), key=key) == sorted(
        ((i, t or "") for i, t in texts), key=key)
    again = bpe.decode_documents(coded, BYTE_SPEC).collect()
    assert sorted(r["text"] for r in again) == sorted(t or "" for _, t in texts)
    assert bpe.encode_documents(docs_of([]), BYTE_SPEC).count() == 0


def test_token_files(spark, docs_of, rng):
    from tests.llm.conftest import make_text

    texts = {i: make_text(rng, rng.randint(0, 80)) for i in rng.sample(range(10_000), 300)} | {7: None, 8: "long " * 20_000}
    path = new_work_path(spark, "tokens")
    token_files.write_token_files(docs_of(texts, extra=["part", "ids"]), WORD_SPEC, path)
    got = {r["doc_id"]: r for r in token_files.token_positions(spark, path).collect()}
    start = 0
    assert len(got) == len(texts)
    for doc_id in sorted(texts):
        want = WORDS.encode(texts[doc_id] or "", add_special_tokens=False).ids + [1]
        row = got[doc_id]
        assert (row["start"], row["n_tokens"]) == (start, len(want))
        assert row["ids_crc32"] == zlib.crc32(np.array(want, "<u4").tobytes())
        start += len(want)
    one = token_files.read_token_files(spark, path, [8, 9_999_999]).collect()
    assert [r["doc_id"] for r in one] == [8] and len(one[0]["ids"]) == 20_001


def test_token_files_with_repeated_and_missing_ids(spark, docs_of):
    path = new_work_path(spark, "tokens")
    token_files.write_token_files(docs_of([(None, "a"), (4, "b c"), (4, "b c"), (None, None)]), WORD_SPEC, path)
    rows = token_files.token_positions(spark, path).orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == [None, None, 4, 4]
    assert sum(r["n_tokens"] for r in rows) == rows[-1]["start"] + rows[-1]["n_tokens"] == 9
    empty = new_work_path(spark, "tokens")
    token_files.write_token_files(docs_of([]), WORD_SPEC, empty)
    assert token_files.token_positions(spark, empty).count() == 0
