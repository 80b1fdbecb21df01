"""Shards along a Hilbert curve through document metadata.

Each metadata dimension is cut into levels of about equal row counts.  A
document's levels are a cell of a grid, and cells are ordered along a Hilbert
curve, which keeps neighbouring cells together in all dimensions at once.  Runs
of the ordered documents become shards, so the files of a shard span few values
of every dimension and readers can skip most files by their statistics.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadro.session import new_work_path

#: Levels per dimension, as a power of two.
BITS = 4
#: Bytes a stored document takes besides its text.
ROW_BYTES = 8
#: Partition numbers stand above this bit in Spark's increasing row ids.
ROW_BITS = 33


def curve_index(cell: Sequence[int], bits: int) -> int:
    """Position of a grid cell on the Hilbert curve of 2**bits levels a side.

    From the coarsest bit down, each half of the grid undoes the reflection or
    exchange of axes that the curve has there; the Gray code of what is left
    gives the position."""
    x = list(cell)
    for level in range(bits - 1, 0, -1):
        half, below = 1 << level, (1 << level) - 1
        for axis in range(len(x)):
            if x[axis] & half:
                x[0] ^= below
            else:
                swap = (x[0] ^ x[axis]) & below
                x[0] ^= swap
                x[axis] ^= swap
    index, parity = 0, 0
    for level in range(bits - 1, -1, -1):
        for value in x:
            parity ^= value >> level & 1
            index = index << 1 | parity
    return index


def curve_table(dimensions: int, bits: int = BITS) -> list[int]:
    """``curve_index`` of every cell, by its levels written one after another."""
    levels = range(1 << bits)
    cells = [()]
    for _ in range(dimensions):
        cells = [(*c, level) for c in cells for level in levels]
    return [curve_index(c, bits) for c in cells]


def _as_number(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Each column as a number of the same order; nulls come first.

    Strings count by the six bytes after what all of them begin with."""
    kinds = dict(df.dtypes)
    texts = [c for c in columns if kinds[c] == "string"]
    ends = df.agg(F.lit(0), *(f(c) for c in texts for f in (F.min, F.max))).first()[1:]
    shared = {c: len(os.path.commonprefix([(v or "").encode() for v in ends[2 * k:2 * k + 2]]))
              for k, c in enumerate(texts)}
    number = lambda c: F.conv(F.rpad(F.hex(F.substring(F.col(c).cast("binary"), shared[c] + 1, 6)), 12, "0"), 16, 10)
    return [F.coalesce((number(c) if c in shared else F.col(c)).cast("double"), F.lit(-1.0)) for c in columns]


def with_curve_position(df: DataFrame, dimensions: Sequence[str], out: str, bits: int = BITS) -> DataFrame:
    """Add ``out``: the curve position of each row's levels in ``dimensions``."""
    numbers = _as_number(df, dimensions)
    shares = [k / (1 << bits) for k in range(1, 1 << bits)]
    cuts = df.agg(*(F.percentile_approx(n, shares, 10_000) for n in numbers)).first()
    cell = F.lit(0)
    for number, own in zip(numbers, cuts):
        level = F.lit(0)
        for cut in sorted(set(own or ())):
            level = level + (number > cut).cast("int")
        cell = cell * (1 << bits) + level
    table = F.split(F.lit(",".join(map(str, curve_table(len(dimensions), bits)))), ",").cast("array<int>")
    return df.withColumn(out, F.get(table, cell))


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                  dimensions: Sequence[str] = ("lang", "source")) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row.

    Shards are runs along the curve through ``dimensions`` and the text size;
    their row counts differ by one at most.  ``slot`` numbers a shard's rows
    from 0.  Equal texts of one cell stand side by side.  Null texts count as
    empty; repeated rows each get a slot."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    narrow = docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + ROW_BYTES).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), *(F.col(c).alias(f"by_{k}") for k, c in enumerate(dimensions)))
    path = new_work_path(docs.sparkSession, "curve")
    narrow.write.parquet(f"{path}/rows")
    rows = docs.sparkSession.read.parquet(f"{path}/rows")
    order = ["position", "text_crc32", "doc_id"]
    placed = with_curve_position(rows, [*(f"by_{k}" for k in range(len(dimensions))), "size"], "position")
    # In sorted partitions the increasing id holds the partition and the row's place in it.
    (placed.repartitionByRange(*order).sortWithinPartitions(*order)
     .select("doc_id", "size", "text_crc32", F.monotonically_increasing_id().alias("row_id"))
     .write.parquet(f"{path}/sorted"))
    ordered = docs.sparkSession.read.parquet(f"{path}/sorted").withColumn("run", F.shiftright("row_id", ROW_BITS))
    runs = ordered.groupBy("run").agg(F.count("*").alias("n"))
    # One row per partition of the sort.
    before = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"),
                       F.sum("n").over(Window.partitionBy()).alias("total"))
    place = F.col("before") + F.col("row_id").bitwiseAND((1 << ROW_BITS) - 1)
    shard = F.expr(f"place * {shards} div total")
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return (ordered.join(runs, "run").withColumn("place", place).withColumn("shard", shard)
            .select("doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"),
                    (F.col("place") - first).alias("slot")))


def write_shards(docs: DataFrame, assigned: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write ``docs`` as Parquet, one folder per shard, rows in slot order.

    Every row is written once: those that share id and text take the places of
    that id and text in turn, and so do rows without an id.  A column ``shard`` of
    ``docs`` gives way to the new one."""
    docs = docs.drop("shard")
    crc = F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary"))
    turn = lambda order: F.row_number().over(Window.partitionBy("_id", "_crc").orderBy(order))
    rows = docs.select("*", F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("_id"), crc.alias("_crc"))
    places = assigned.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("_id"),
                             F.col("text_crc32").alias("_crc"), F.col("shard").alias("_shard"), F.col("slot").alias("_slot"))
    (rows.withColumn("_turn", turn("_id")).join(places.withColumn("_turn", turn("_shard")), ["_id", "_crc", "_turn"])
     .repartitionByRange("_shard", "_slot").sortWithinPartitions("_shard", "_slot")
     .select(*docs.columns, F.col("_shard").alias("shard")).write.partitionBy("shard").parquet(path))
