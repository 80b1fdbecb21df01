"""Running a Python function over (id, text) columns in Arrow batches."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadro.session import ship_package

ROWS_PER_SLICE = 256


def slices(batches: Iterable[pa.RecordBatch], rows: int = ROWS_PER_SLICE) -> Iterator[pa.RecordBatch]:
    """The batches cut to ``rows`` rows, so that a task holds few texts as
    Python strings at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def map_texts(docs: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``work`` over batches of two columns: ``doc_id`` and ``text`` (null: empty).

    Only these two columns leave the scan, whatever else ``docs`` holds."""
    ship_package(docs.sparkSession)
    narrow = docs.select(F.col(id_col).cast("bigint").alias("doc_id"),
                         F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _forget_other_stages()
        yield from work(batches)
        release_memory()

    return narrow.mapInArrow(run, schema)


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder`` (default: ``$TOKENIZER_DIR``).

    It is read where the job is planned and travels with the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class WordCache(dict):
    """What a function returns for a word, kept for the words seen lately.

    Two generations of at most ``most`` words each: when the young one is full
    it becomes the old one, and words still in use move up again.  Long words are
    not kept, so memory stays constant whatever words a corpus has."""

    LONGEST = 64

    def __init__(self, make: Callable, most: int = 150_000):
        super().__init__()
        self.make, self.most, self.old = make, most, {}

    def __missing__(self, word):
        found = self.old.get(word)
        if found is None:
            found = self.make(word)
            if len(word) > self.LONGEST:
                return found
        if len(self) >= self.most:
            self.old = dict(self)
            self.clear()
        self[word] = found
        return found

    def forget(self) -> None:
        """Let go of all words, as at the end of a task: many idle workers with full
        caches would take the memory of those that run."""
        self.clear()
        self.old = {}


_HELD: dict = {}


def _forget_other_stages() -> None:
    """Let go of what this worker held for another stage.

    Workers serve one stage after the other, and the tables and caches of each
    would otherwise add up."""
    task = TaskContext.get()
    stage = task.stageId() if task else None
    if _HELD.get("stage") != stage:
        _HELD.clear()
        _HELD["stage"] = stage
        release_memory()


def release_memory() -> None:
    """Give memory that this process has freed back to the system.

    A worker lives on between its tasks.  What it keeps for later ones is missing
    where the executor sorts and joins."""
    pa.default_memory_pool().release_unused()
    # Only the GNU C library keeps freed memory between pieces in use, and has this.
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if os.name == "posix" else None
    if trim:
        trim(0)


def held(make: Callable, *args):
    """``make(*args)``, made once and kept for this worker's tasks of the same stage."""
    if (make, args) not in _HELD:
        _HELD[make, args] = make(*args)
    return _HELD[make, args]
