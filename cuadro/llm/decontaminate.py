"""Finds training documents that contain benchmark items, edited or not.

Runs of a few words that an item shares with a document seed a comparison: the
item is aligned with the text around the seeds (Smith-Waterman on words), which
scores copies with changed, missing or added words as well.  Passages whose words
cannot add up to the least score are left out before that.  The benchmark is the
query side: it is compared with all documents block by block, and each block has a
bounded size.  Of a document only the words that a block has are told apart.
"""

from __future__ import annotations

import math
import re
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadro.llm.batches import map_texts, slices
from cuadro.session import ship_package

#: A copy with every fourth word replaced still has runs of three.
SEED_WORDS = 3
#: Share of an item's words that the best alignment must be worth.
LEAST_SCORE = 0.5
#: So many words alone are a phrase that any text may hold, though they may be
#: half of a short item.
PHRASE_WORDS = 4
#: Words of benchmark text that are compared with the documents in one pass.
BLOCK_WORDS = 4_000_000
ALIGNED_CELLS = 1 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Stands for all words that no item has.  The codes of words are odd.
OTHER_WORD = 2
_MARKS = re.compile(r"(?:[^\w\s]|_)+")
_ASCII_MARKS = {k: None for k in range(128) if _MARKS.match(chr(k))}


def plain_words(text: str) -> list[str]:
    """The words of ``text`` in lower case, marks left out."""
    # Translating is much faster, but for ASCII only.
    return (text.translate(_ASCII_MARKS) if text.isascii() else _MARKS.sub("", text)).lower().split()


def word_codes(text: str) -> np.ndarray:
    """Hashes of the words of ``text``, marks and letter case left out."""
    return np.array([xxhash.xxh3_64_intdigest(word) | 1 for word in plain_words(text)], np.uint64)


def runs(codes: np.ndarray, width: int = SEED_WORDS) -> np.ndarray:
    """A hash for each run of ``width`` words."""
    n = len(codes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    hashes = np.zeros(n, np.uint64)
    for k in range(width):
        hashes = (hashes ^ codes[k:n + k]) * _FACTOR
        hashes ^= hashes >> np.uint64(29)
    return hashes


class ItemBlock:
    """A block of benchmark items, with their words and, in sorted order, runs."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = np.array([i for i, _ in items], np.int64)
        self.codes = [word_codes(text) for _, text in items]
        self.lengths = np.array([len(c) for c in self.codes], np.int64)
        self.words = {word: code for (_, text), codes in zip(items, self.codes)
                      for word, code in zip(plain_words(text), codes.tolist())}
        found = [runs(c) for c in self.codes]
        self.runs = np.concatenate([*found, np.empty(0, np.uint64)])
        self.item = np.repeat(np.arange(len(items)), [len(f) for f in found])
        order = np.argsort(self.runs, kind="stable")
        self.runs, self.item = self.runs[order], self.item[order]

    def read(self, text: str) -> np.ndarray:
        """The codes of a text's words, where words that no item has share one."""
        words = plain_words(text)
        return np.fromiter(map(self.words.get, words, repeat(OTHER_WORD)), np.uint64, len(words))

    def hits(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(item, place in the text) of every shared run."""
        text_runs = runs(codes)
        known = codes != OTHER_WORD
        at = np.flatnonzero(np.logical_and.reduce([known[k:len(text_runs) + k] for k in range(SEED_WORDS)]))
        text_runs = text_runs[at]
        first = np.searchsorted(self.runs, text_runs)
        often = np.searchsorted(self.runs, text_runs, "right") - first
        k = np.repeat(first - np.cumsum(often) + often, often) + np.arange(often.sum())
        return self.item[k], np.repeat(at, often)


def alignment_scores(items: list[np.ndarray], windows: list[np.ndarray]) -> np.ndarray:
    """Best local alignment of each item in its window: a word that agrees
    counts 1, one that differs, lacks or is added counts -1; as a share of the
    item's words.  All pairs are aligned at once, row by row."""
    height, width = max(map(len, items)), max(map(len, windows))
    a, b = np.zeros((len(items), height), np.uint64), np.ones((len(items), width), np.uint64)
    for k, (item, window) in enumerate(zip(items, windows)):
        a[k, :len(item)], b[k, :len(window)] = item, window
        b[k, len(window):] = 2
    steps = np.arange(width, dtype=np.int32)
    above = np.zeros((len(items), width + 1), np.int32)
    best = np.zeros(len(items), np.int32)
    for row in range(height):
        here = np.maximum(above[:, :-1] + np.where(b == a[:, row:row + 1], 1, -1), above[:, 1:] - 1)
        # A gap in the item costs one for each word passed.
        here = np.maximum.accumulate(np.maximum(here, 0) + steps, axis=1) - steps
        above[:, 1:] = here
        best = np.maximum(best, here.max(axis=1))
    return best / np.array([len(i) for i in items])


def score_bound(item: np.ndarray, window: np.ndarray) -> float:
    """A score that no alignment of the item in the window exceeds: each word of
    the aligned part that the window lacks costs 1, the others count 1 at best."""
    there, worth, best = set(window.tolist()), 0, 0
    for word in item.tolist():
        worth = worth + 1 if word in there else max(0, worth - 1)
        best = max(best, worth)
    return best / len(item)


def _candidates(docs: DataFrame, block: ItemBlock, least_score: float) -> DataFrame:
    """One row for each passage of a document that shares runs with an item and
    may reach the least score, with the passage's words."""

    def work(batches):
        for part in slices(batches):
            rows = []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                codes = block.read(text)
                item, at = block.hits(codes)
                if not len(item):
                    continue
                order = np.lexsort((at, item))
                item, at = item[order], at[order]
                ends = np.flatnonzero((item[1:] != item[:-1]) | (at[1:] - at[:-1] > block.lengths[item[1:]])).tolist()
                for first, last in zip([0, *(end + 1 for end in ends)], [*ends, len(item) - 1]):
                    margin = block.lengths[item[first]]
                    window = codes[max(0, at[first] - margin):at[last] + margin + SEED_WORDS]
                    if score_bound(block.codes[item[first]], window) >= least_score:
                        rows.append((doc_id, int(item[first]), window.tobytes()))
            columns = zip(*rows) if rows else [[]] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (
                pa.int64(), pa.int32(), pa.binary()))], ["doc_id", "item", "passage"])

    return map_texts(docs, work, "doc_id bigint, item int, passage binary")


def _align(candidates: DataFrame, block: ItemBlock, least_score: float) -> DataFrame:
    """The passages that score enough and are the whole item or more than a phrase."""
    ship_package(candidates.sparkSession)

    def work(batches):
        for part in slices(batches, 1024):
            item = np.asarray(part.column("item"))
            windows = [np.frombuffer(p, np.uint64) for p in part.column("passage").to_pylist()]
            scores, order = np.zeros(len(item)), sorted(range(len(item)), key=lambda k: len(windows[k]))
            while order:
                size = max(1, ALIGNED_CELLS // max(1, len(windows[order[-1]])))
                now, order = order[-size:], order[:-size]
                scores[now] = alignment_scores([block.codes[item[k]] for k in now], [windows[k] for k in now])
            worth = scores * [len(block.codes[k]) for k in item]
            kept = pa.array((scores >= least_score) & ((worth > PHRASE_WORDS + 0.5) | (scores == 1)))
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "item_id": pa.array(block.ids[item]), "score": pa.array(scores)}).filter(kept)

    return candidates.mapInArrow(work, "doc_id bigint, item_id bigint, score double")


def find_benchmark_copies(docs: DataFrame, benchmark: DataFrame, least_score: float = LEAST_SCORE,
                          block_words: int = BLOCK_WORDS) -> DataFrame:
    """(doc_id, item_id, score) for each document and benchmark item (item_id,
    text) that it contains; ``score`` is the alignment's worth as a share of the
    item, 1 for an exact copy.

    Items of fewer than three words, null ones and ones without an id identify no
    copy, nor do four words that are half of a short item.  Documents that repeat
    an id give one row with the best score; those without an id share the row of
    the null id."""
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("item_id").cast("bigint").alias("item_id"), "text").distinct()
    sized = items.withColumn("words", F.size(F.split("text", r"\s+")))
    total = sized.agg(F.sum("words")).first()[0] or 0
    blocks = max(1, math.ceil(total / block_words))
    found = None
    for k in range(blocks):
        mine = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        block = ItemBlock([(r["item_id"], r["text"]) for r in mine.collect()])
        scored = _align(_candidates(docs, block, least_score), block, least_score)
        found = scored if found is None else found.unionByName(scored)
    return found.groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))


def drop_benchmark_copies(docs: DataFrame, copies: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item; rows without an id stay."""
    leaked = copies.where("doc_id IS NOT NULL").select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(leaked, id_col, "left_anti")
