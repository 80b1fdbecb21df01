"""Byte-pair encoding as a streaming transducer with bounded lookahead.

A merge list decides how far text to the right can still change a token.  That
distance is computed once from the list (:func:`lookahead`); a token is emitted
as soon as so many bytes behind it have been read, so a word of any length is
encoded with constant memory.  Decoding feeds token bytes to an incremental
UTF-8 decoder.  Words seen lately are remembered with their ids.
"""

from __future__ import annotations

import codecs
import json
import re
from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from cuadro.llm.batches import WordCache, held, map_texts, slices
#: A merge rule is its rank and the new id in one number.
ID_LIMIT, NO_RULE = 1 << 32, 1 << 62


def _words(engine, letter: str, number: str, blank: str):
    """How byte-level tokenizers split text into words before merging, given the
    character classes."""
    return engine.compile(rf" ?[{letter}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[{number}]+| ?[^{blank}{letter}{number}]+"
                          rf"|[{blank}]+(?![^{blank}])|[{blank}]+")


WORDS = _words(regex, r"\p{L}", r"\p{N}", r"\p{White_Space}")
#: The same for texts in Latin-1, for which the standard library is faster.
LATIN_WORDS = _words(re, "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼½¾", r"\t-\r \x85\xa0")


def split_words(text: str) -> list[str]:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return WORDS.findall(text)
    return LATIN_WORDS.findall(text)


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: its own
    Latin-1 character when printable, else the next free one from U+0100."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return {b: chr(b if b in own else next(free)) for b in range(256)}


def lookahead(merges: Iterable[tuple[bytes, bytes]]) -> int:
    """Bytes behind a token that suffice to know that it stays.

    ``reach[t]`` bounds how far behind its end a token ``t`` depends on the
    text, after the merges so far.  A merge (u, v) lets the fate of u depend on
    whether v follows, and that of v on whether u precedes it."""
    reach: dict[bytes, int] = {}
    for u, v in merges:
        of_u, of_v = reach.get(u, 0), reach.get(v, 0)
        reach[u + v] = max(reach.get(u + v, 0), of_v, of_u - len(v))
        reach[v] = max(of_v, of_u - len(v))
        reach[u] = max(reach.get(u, 0), len(v) + of_v)
    return max(reach.values(), default=0)


class BytePairCodec:
    """Encodes and decodes with the vocabulary and merge list of a byte-level
    tokenizer file (``spec``: its JSON text)."""

    def __init__(self, spec: str):
        known = json.loads(spec)
        byte_of = {letter: b for b, letter in byte_letters().items()}
        as_bytes = lambda token: bytes(byte_of[c] for c in token)
        vocab = {as_bytes(t): i for t, i in known["model"]["vocab"].items() if all(c in byte_of for c in t)}
        self.special = {t["content"]: t["id"] for t in known.get("added_tokens", [])}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in known["model"]["merges"]]
        merges = [(as_bytes(u), as_bytes(v)) for u, v in pairs]
        self.rules = {(vocab[u], vocab[v]): rank * ID_LIMIT + vocab[u + v] for rank, (u, v) in enumerate(merges)}
        self.single = [vocab[bytes([b])] for b in range(256)]
        self.bytes_of = {i: t for t, i in vocab.items()} | {i: t.encode() for t, i in self.special.items()}
        self.lookahead = lookahead(merges)
        self.window = 2 * self.lookahead + 2 * max(map(len, vocab))
        self.packed = WordCache(lambda word: array("I", self.word_ids(word.encode())).tobytes(), most=80_000)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def merge(self, text: bytes) -> list[int]:
        """Apply the merge list to ``text``: best-ranked pair first, left to right."""
        ids, rule = [self.single[b] for b in text], self.rules.get
        ranks = [rule(pair, NO_RULE) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < NO_RULE:
            k = ranks.index(best)
            ids[k:k + 2] = [best % ID_LIMIT]
            del ranks[k]
            if k:
                ranks[k - 1] = rule((ids[k - 1], ids[k]), NO_RULE)
            if k < len(ranks):
                ranks[k] = rule((ids[k], ids[k + 1]), NO_RULE)
        return ids

    def word_ids(self, word: bytes) -> Iterator[int]:
        """Token ids of one word, each emitted once no later byte can change it."""
        start = 0
        while len(word) - start > self.window:
            stable = start + self.window - self.lookahead
            for token in self.merge(word[start:start + self.window]):
                if start + len(self.bytes_of[token]) > stable:
                    break
                start += len(self.bytes_of[token])
                yield token
        yield from self.merge(word[start:])

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers.  Special
        tokens written out in the text become their ids."""
        parts = self.cut.split(text) if self.cut and any(t in text for t in self.special) else [text]
        return b"".join(
            array("I", [self.special[part]]).tobytes() if k % 2
            else b"".join(map(self.packed.__getitem__, split_words(part)))
            for k, part in enumerate(parts))

    def decode(self, packed: bytes, step: int = 1 << 16) -> str:
        """The text of packed ids; broken byte sequences become U+FFFD."""
        state, out = codecs.getincrementaldecoder("utf-8")("replace"), []
        for at in range(0, len(packed), 4 * step):
            ids = memoryview(packed)[at:at + 4 * step].cast("I")
            out.append(state.decode(b"".join(map(self.bytes_of.__getitem__, ids))))
        return "".join([*out, state.decode(b"", True)])


def codec(spec: str) -> BytePairCodec:
    return held(BytePairCodec, spec)


def encode_documents(docs: DataFrame, spec: str, decode: bool = False,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids[, decoded]): each document's token ids, packed as
    little-endian unsigned 32-bit integers, and their text again.

    One row per input row, repeated rows and rows without an id included.  A
    null or empty text has no ids and decodes to the empty text."""

    def work(batches):
        coder = codec(spec)
        for part in slices(batches):
            ids = [coder.encode(text) for text in part.column("text").to_pylist()]
            columns = {"doc_id": part.column("doc_id"), "ids": pa.array(ids, pa.binary())}
            if decode:
                columns["decoded"] = pa.array([coder.decode(x) for x in ids], pa.string())
            yield pa.RecordBatch.from_pydict(columns)
        coder.packed.forget()

    return map_texts(docs, work, "doc_id bigint, ids binary" + ", decoded string" * decode, id_col, text_col)


def decode_documents(tokens: DataFrame, spec: str) -> DataFrame:
    """(doc_id, text) from the (doc_id, ids) rows of :func:`encode_documents`."""

    def work(batches):
        coder = codec(spec)
        for part in slices(batches):
            texts = [coder.decode(x or b"") for x in part.column("ids").to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "text": pa.array(texts, pa.string())})

    return tokens.select("doc_id", "ids").mapInArrow(work, "doc_id bigint, text string")
