"""Document fingerprints by consistent weighted sampling.

A document is a set of words, the runs between blanks in lower case, each
weighing as many characters as it covers in the text.  Each sample draws two gamma variables and a shift for every word and
picks the word that comes first under them, together with the step its weight
falls on; the draws depend on the word and the sample alone.  Two documents
pick the same word and step with a probability that equals their generalised
Jaccard similarity: common weight (smaller of both) over total weight (larger).
"""

from __future__ import annotations

import zlib
from base64 import b64decode, b64encode
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadro.session import ship_package

SAMPLES = 64
#: Words taken at a time, so that long texts need no more memory.
WORDS_AT_ONCE = 256

_random = np.random.default_rng(17)
#: Values of the gamma variables, picked by 16 random bits each.
STEPS, SCALES = _random.gamma(2, size=(2, 1 << 16)).astype(np.float32)
SCALES = np.log(SCALES)
#: Numbers that set the draws of the samples apart.
LANES = _random.integers(1 << 32, size=(2, SAMPLES), dtype=np.uint32)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Each 32-bit number spread over all 32-bit numbers."""
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
        x = (x ^ (x >> np.uint32(shift))) * np.uint32(factor)
    return x ^ (x >> np.uint32(16))


def sample_text(text: str) -> np.ndarray:
    """The picks of all samples as 16-bit numbers, none for a text of blanks only."""
    counts = Counter(text.lower().split())
    if not counts:
        return np.empty(0, np.uint16)
    seeds = np.array([zlib.crc32(word.encode("utf-8", "replace")) for word in counts], np.uint32)
    weights = np.log(np.array([len(word) * n for word, n in counts.items()], np.float32))
    first, picks = np.full(SAMPLES, np.inf, np.float32), np.zeros(SAMPLES, np.uint32)
    for at in range(0, len(seeds), WORDS_AT_ONCE):
        seed, weight = seeds[at:at + WORDS_AT_ONCE, None], weights[at:at + WORDS_AT_ONCE, None]
        bits, more = _mixed(seed ^ LANES[0]), _mixed(seed ^ LANES[1])
        step, scale = STEPS.take(bits & 0xFFFF, mode="clip"), SCALES.take(bits >> 16, mode="clip")
        shift = (more >> 8).astype(np.float32) * np.float32(2 ** -24)
        level = np.floor(weight / step + shift)
        order = scale - step * (level - shift + 1)
        best = order.argmin(0), np.arange(SAMPLES)
        pick = _mixed(seed[best[0], 0] + level[best].astype(np.int64).astype(np.uint32) * np.uint32(0x9E3779B1))
        picks = np.where(order[best] < first, pick, picks)
        first = np.minimum(order[best], first)
    return picks.astype(np.uint16)


def add_fingerprint(docs: DataFrame, text_col: str = "text", out: str = "fingerprint") -> DataFrame:
    """``docs`` with the column ``out``: the samples of the text, 16 bits each, in
    base 64.

    Equal texts have equal fingerprints, whatever their order of words.  Null
    texts and texts of blanks only have the empty one.  A column of that name is replaced."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("string")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([b64encode(sample_text(text.as_py() or "")).decode() for text in texts], pa.string())

    return docs.withColumn(out, fingerprint(text_col))


def likeness(a: str | Column, b: str | Column) -> Column:
    """Estimated similarity of two documents from their fingerprints, 0 to 1: the
    share of samples that agree.  Two empty fingerprints are alike (1), an empty
    and another one are not (0); null if either is null."""

    @F.arrow_udf("double")
    def agreeing(left: pa.Array, right: pa.Array) -> pa.Array:
        def share(x: str | None, y: str | None) -> float | None:
            if x is None or y is None:
                return None
            if x == y or not (x and y):
                return float(x == y)
            return float((np.frombuffer(b64decode(x), np.uint16) == np.frombuffer(b64decode(y), np.uint16)).mean())

        return pa.array(map(share, left.to_pylist(), right.to_pylist()), pa.float64())

    return agreeing(a, b)
