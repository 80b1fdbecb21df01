"""Spelling variants: words one letter apart, grouped under their commonest form.

Two words one letter apart agree in the first or in the last half of the
shorter one, so the vocabulary is cut into regions of words that share a half
and every such pair falls into exactly one region.  A region is indexed in bit
slices: for each position and letter, the set of words with that letter there,
as one integer with a bit for each word.  A word is looked up letter by letter;
each letter moves the set of words without an error so far and the sets with
one error, whose positions are shifted where a letter is missing or extra.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadro.operators.tables import Rounds
from cuadro.session import ship_package

#: A word is a longest run of these letters.
WORD = r"[A-Za-zÀ-ÿ]+"
SHORTEST, FEWEST = 5, 3
#: Larger regions are indexed in parts of about this many words.
REGION_WORDS = 32_768
REGION = ["size", "side", "half", "part"]


def count_words(docs: DataFrame, text_col: str = "text", shortest: int = SHORTEST, fewest: int = FEWEST) -> DataFrame:
    """(word, n) of all words of at least ``shortest`` letters that occur at
    least ``fewest`` times; A to Z count as lower case."""
    runs = docs.select(F.explode(F.regexp_extract_all(F.col(text_col), F.lit(f"({WORD})"), 1)).alias("run"))
    counts = runs.where(F.char_length("run") >= shortest).groupBy("run").agg(F.count("*").alias("n"))
    return (counts.groupBy(F.translate("run", ascii_uppercase, ascii_lowercase).alias("word"))
            .agg(F.sum("n").alias("n")).where(F.col("n") >= fewest))


class BitSlices:
    """A set of words as one integer for each (position, letter) and length.

    Bit k stands for the k-th of ``words``."""

    def __init__(self, words: Iterable[str]):
        self.all, self.at, self.of_length = 0, defaultdict(int), defaultdict(int)
        for k, word in enumerate(words):
            bit = 1 << k
            self.all |= bit
            self.of_length[len(word)] |= bit
            for place in enumerate(word):
                self.at[place] |= bit

    def one_apart(self, word: str, apart_from: int = 0) -> int:
        """The words that differ from ``word`` by one replaced, missing or extra
        letter, other than those that share its first ``apart_from`` letters."""
        at, length = self.at.get, len(word)
        same, replaced, missing, extra, shared = self.all, 0, 0, self.all, 0
        for k, letter in enumerate(word):
            here = at((k, letter), 0)
            replaced = replaced & here | same & ~here
            missing = missing & at((k - 1, letter), 0) | same
            same &= here
            extra = extra & at((k + 1, letter), 0) | same
            if k + 1 == apart_from:
                shared = same
        sized = self.of_length.get
        return (replaced & sized(length, 0) | extra & sized(length + 1, 0) | missing & sized(length - 1, 0)) & ~shared


def _search_region(size: int, side: str, rows: list[tuple[str, int, bool]]) -> Iterator[tuple[str, int, int, str]]:
    """(word, near words, n of the commonest, the commonest) for each of ``rows``
    (word, n, indexed) with near words among the indexed ones.

    Of two near words the shorter one has ``size`` letters."""
    # Commonest first: the lowest bit of a set is then its commonest word.
    known = sorted(((-n, word) for word, n, indexed in rows if indexed))
    slices = BitSlices(word for _, word in known)
    longer = slices.of_length[size + 1]
    for word, _, _ in rows:
        near = slices.one_apart(word, size // 2 if side == "last" else 0)
        if len(word) > size:
            near &= ~longer
        if near:
            n, form = known[(near & -near).bit_length() - 1]
            yield word, near.bit_count(), -n, form


def near_words(words: DataFrame, shortest: int = SHORTEST, region_words: int = REGION_WORDS) -> DataFrame:
    """(word, n_near, near_n, near) for each of ``words`` (word, n; no word twice)
    with others one letter apart: how many, and the commonest of them (ties: the
    first in code-point order) with its n.  ``shortest`` bounds the words' length
    from below."""
    ship_package(words.sparkSession)
    length = F.char_length("word")
    regions = F.array(*[
        F.struct(size.alias("size"), F.lit(side).alias("side"), half.alias("half"))
        for size in (length, length - 1)
        for side, half in (("first", F.left("word", F.floor(size / 2))), ("last", F.right("word", size - F.floor(size / 2))))])
    placed = words.select("word", "n", F.inline(regions)).where(F.col("size") >= shortest)
    parts = placed.groupBy(*REGION[:3]).agg(F.count("*").alias("rows")).where("rows > 1").select(
        *REGION[:3], F.ceil(F.col("rows") / region_words).alias("parts"))
    # In a region of several parts, a word is indexed in one and looked up in all.
    own = F.pmod(F.xxhash64("word"), F.col("parts"))
    dealt = (placed.join(parts, REGION[:3])
             .select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"))
             .select(*REGION, "word", "n", (F.col("part") == own).alias("indexed")))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        found = (hit for (size, side, _, _), region in groupby(rows, itemgetter(0, 1, 2, 3))
                 for hit in _search_region(size, side, [row[4:] for row in region]))
        while some := list(islice(found, 10_000)):
            yield pa.RecordBatch.from_pydict(dict(zip(("word", "n_near", "near_n", "near"), map(list, zip(*some)))))

    hits = (dealt.repartition(*REGION).sortWithinPartitions(*REGION)
            .mapInArrow(search, "word string, n_near bigint, near_n bigint, near string"))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    return hits.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.order")).alias("near_n"), "best.near")


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): the end of each word's chain of forms, the
    word itself where ``form`` is null.  Chains must not run in circles."""
    store = Rounds(forms.sparkSession, "forms")
    tips = store.save(forms.select("word", F.coalesce("form", "word").alias("root"), F.lit(True).alias("moved")))
    while not tips.where("moved").isEmpty():
        ahead = tips.select(F.col("word").alias("root"), F.col("root").alias("next"))
        tips = store.save(tips.join(ahead, "root").select(
            "word", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")))
    return tips.select("word", "root")


def group_spellings(docs: DataFrame, text_col: str = "text", shortest: int = SHORTEST, fewest: int = FEWEST,
                    times: float = 2.0) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each word of ``docs``.

    ``form`` is the commonest word one letter apart, if it occurs at least
    ``times`` (over 1) as often; ``root`` ends the chain of forms.  Null and
    empty texts have no words, repeated rows count each time, and an empty table
    gives an empty result.  Columns other than the text are not read."""
    words = Rounds(docs.sparkSession, "words").save(count_words(docs, text_col, shortest, fewest))
    usual = F.col("near_n") >= times * F.col("n")
    linked = Rounds(docs.sparkSession, "near_words").save(
        words.join(near_words(words, shortest), "word", "left").select(
            "word", F.when(usual, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, F.col("near_n")).alias("form_n")))
    return linked.join(last_forms(linked), "word").select("word", "form", "root", "n", "n_near", "form_n")
