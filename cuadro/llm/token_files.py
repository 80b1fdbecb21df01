"""Token ids of documents in ORC files, in document order.

Ids are stored as integer arrays, which ORC run-length encodes; row indexes and
Bloom filters on ``doc_id`` let a reader skip stripes and row groups, and each
stripe can be read by its own task.  ``part`` numbers the files and ``offset``
is a document's first token within its file, so global positions need only one
total per file.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Sequence
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadro.llm.batches import WordCache, held, map_texts, slices
from cuadro.llm.bpe import byte_letters

END_ID = 1
STRIPE_BYTES = 16 << 20
_TOKEN_ID = attrgetter("id")


class ChunkEncoder:
    """Encodes texts with the ``tokenizers`` library, one chunk at a time.

    Chunks are what stands between spaces and line ends.  The tokenizer's words
    never span two of them, so their ids in order are the ids of the text; chunks
    seen lately are not encoded again."""

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.letters = Tokenizer.from_str(spec), byte_letters()
        self.model = self.tokenizer.model
        self.ids = WordCache(self.encode_chunk, most=300_000)

    def encode_chunk(self, chunk: str) -> bytes:
        """A word of Latin letters goes to the model as the tokenizer would pass
        it on: in lower case and byte letters.  A comma or full stop behind it is
        a word of its own."""
        word = chunk[:-1] if chunk[-1:] in (",", ".") else chunk
        if word.isalpha() and (word.isascii() or max(word) < "\u0100"):
            if word is not chunk:
                return self.ids[word] + self.ids[chunk[-1]]
            if not word.islower():
                return self.ids[word.lower()]
            if not word.isascii():
                word = "".join(map(self.letters.__getitem__, word.encode()))
            return array("i", map(_TOKEN_ID, self.model.tokenize(word))).tobytes()
        return array("i", self.tokenizer.encode(chunk, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.ids.__getitem__, text.replace("\n", " ").split(" ")))


def encoder(spec: str) -> ChunkEncoder:
    return held(ChunkEncoder, spec)


def write_token_files(docs: DataFrame, spec: str, path: str, end_id: int = END_ID,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write (doc_id, part, offset, ids) as ORC under ``path``, which must be new.

    Rows are in ascending ``doc_id`` order within and across files, rows
    without an id first; rows that repeat an id follow each other.  Each
    document ends with ``end_id``, so a null or empty text has that id alone."""

    def work(batches):
        coder, part, offset = encoder(spec), TaskContext.get().partitionId(), 0
        end = np.array([end_id], np.int32).tobytes()
        for rows in slices(batches):
            packed = [coder.encode(text) + end for text in rows.column("text").to_pylist()]
            bounds = np.cumsum([0] + [len(p) // 4 for p in packed], dtype=np.int64)
            ids = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)),
                                           pa.array(np.frombuffer(b"".join(packed), np.int32)))
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id"), "part": pa.array([part] * len(packed), pa.int32()),
                "offset": pa.array(bounds[:-1] + offset), "ids": ids})
            offset += int(bounds[-1])

    ordered = docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col)
    (map_texts(ordered, work, "doc_id bigint, part int, offset bigint, ids array<int>", id_col, text_col)
     .write.option("compression", "zstd").option("orc.bloom.filter.columns", "doc_id")
     .option("orc.stripe.size", STRIPE_BYTES).option("orc.create.index", "true").orc(path))


def read_token_files(spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None) -> DataFrame:
    """The stored rows; with ``doc_ids``, only those documents, for which the
    reader skips stripes and row groups by their statistics and Bloom filters."""
    stored = spark.read.orc(path)
    return stored if doc_ids is None else stored.where(F.col("doc_id").isin(list(doc_ids)))


def token_positions(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every stored document.

    ``start`` counts the tokens of all documents before it; ``ids_crc32`` is
    the unsigned CRC-32 of its ids as little-endian 32-bit integers."""

    def sums(batches):
        for rows in slices(batches):
            lists = rows.column("ids")
            values = np.asarray(lists.values, dtype="<u4")
            bounds = np.asarray(lists.offsets)
            crcs = [zlib.crc32(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id"), "part": rows.column("part"), "offset": rows.column("offset"),
                "n_tokens": pa.array(np.diff(bounds).astype(np.int64)), "ids_crc32": pa.array(crcs, pa.int64())})

    stored = read_token_files(spark, path)
    rows = stored.mapInArrow(sums, "doc_id bigint, part int, offset bigint, n_tokens bigint, ids_crc32 bigint")
    # One row per file: the window runs over file totals, not over documents.
    totals = stored.groupBy("part").agg(F.max(F.col("offset") + F.size("ids")).alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    return rows.join(starts, "part").select(
        "doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")
