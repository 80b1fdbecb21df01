"""Exact Jaccard self-join of documents over word shingles, in metric space.

Jaccard distance is a metric that is 1 between documents without a common
shingle, so the join works in three steps:

1. Documents that cannot have a partner leave.  A partner shares at least
   ``threshold`` of a document's shingles, hence a known number of those that
   hash lowest.  One pass over the texts counts how many of these occur in
   another document.
2. The documents left that share one of their rarest shingles form a region.
   Every linked pair shares at least one region.
3. Each region gets a pivot, and its documents are laid in rings by their
   distance to it.  By the triangle inequality linked documents lie in the same
   ring or in neighbouring ones, so later pivots are copied into the rings
   beside their own only.  Regions whose documents are all connected are done;
   the others go on with twice as many pivots each time.

Equal shingle sets count as one document until the end.  Every link between
different sets in different components is found or implied by others, so the
components are exact.
"""

from __future__ import annotations

import math
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadro.llm.batches import map_texts, slices
from cuadro.operators.graph import connected_components
from cuadro.session import new_work_path

SHINGLE_WORDS = 5
#: Similarity at which two documents link, in hundredths.
PERCENT = 75
#: Of the shingles that hash lowest, those beyond the least number that must
#: hold a common one: one in so many.
EXTRA = 10
#: Parts of the hash range for which shared shingles are counted.
PARTS = 16
DOCS_PER_BATCH = 4096
SEEDS_PER_BUCKET = 250_000
SHARED_HERE = 0xFFFF
_FACTOR, _MIX_1, _MIX_2 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def shingles(text: str, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``width`` words.

    Letters A-Z are lower-cased; words are divided by ASCII white space.  A text
    of fewer words is one run; one without words has none."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(codes))
    runs = np.full(len(codes) - width + 1, width, np.uint64)
    for k in range(width):
        runs = runs * _FACTOR + codes[k:len(codes) - width + 1 + k]
    runs = (runs ^ (runs >> np.uint64(30))) * _MIX_1
    runs = (runs ^ (runs >> np.uint64(27))) * _MIX_2
    return np.unique(runs ^ (runs >> np.uint64(31)))


def least_overlap(size: int, percent: int = PERCENT) -> int:
    """Shingles that a set of ``size`` shares with any partner, at least."""
    return -(-size * percent // 100)


def seed_count(size: int, percent: int = PERCENT) -> int:
    """How many of the lowest-hashing shingles to look at."""
    return size - least_overlap(size, percent) + -(-size // EXTRA)


def _scan(docs: DataFrame, buckets: int, percent: int, width: int) -> DataFrame:
    """Rows of two kinds.  For each document: its shingle count, a hash of its
    set, its place among all documents, and how many of its seeds another set of
    the same batch has.  For each batch and bucket: the seeds and the places of
    the documents in the batch that they are from."""

    def work(batches):
        task = TaskContext.get().partitionId() << 32
        for first_place, part in zip(count(task, DOCS_PER_BATCH), slices(batches, DOCS_PER_BATCH)):
            ids = part.column("doc_id")
            sizes, sets, seeds, owners = [], [], [], []
            seen: dict[int, int] = {}
            for k, text in enumerate(part.column("text")):
                found = shingles(text.as_py(), width)
                key = xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63)
                sizes.append(len(found))
                sets.append(key)
                if len(found) and seen.setdefault(key, k) == k:
                    seeds.append(found[:seed_count(len(found), percent)])
                    owners.append(np.full(len(seeds[-1]), k, np.uint16))
            shared = np.zeros(len(sizes), np.int64)
            rows = {"doc_id": ids, "size": pa.array(sizes, pa.int64()), "set_key": pa.array(sets, pa.int64())}
            n = len(sizes)
            if seeds:
                seed, owner = np.concatenate(seeds), np.concatenate(owners)
                order = np.argsort(seed, kind="stable")
                seed, owner = seed[order], owner[order]
                first = np.flatnonzero(np.r_[True, seed[1:] != seed[:-1]])
                often = np.diff(np.r_[first, len(seed)])
                np.add.at(shared, owner[np.repeat(often > 1, often)], 1)
                seed, owner = seed[first], np.where(often > 1, SHARED_HERE, owner[first]).astype(np.uint16)
                bucket = ((seed >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                bucket, seed, owner = bucket[order], seed[order].astype(np.uint32), owner[order]
                cuts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1], True])
                blobs = [(int(bucket[a]), first_place, seed[a:b].tobytes(), owner[a:b].tobytes())
                         for a, b in zip(cuts[:-1], cuts[1:])]
                yield _batch(len(blobs), dict(zip(("bucket", "place", "seeds", "owners"), zip(*blobs))))
            yield _batch(n, rows | {"shared": pa.array(shared), "place": pa.array(range(first_place, first_place + n))})

    return map_texts(docs, work, ", ".join(f"{f.name} {_SQL[f.type]}" for f in _SCHEMA))


_SCHEMA = pa.schema([("doc_id", pa.int64()), ("size", pa.int64()), ("set_key", pa.int64()), ("shared", pa.int64()),
                     ("place", pa.int64()), ("bucket", pa.int32()), ("seeds", pa.binary()), ("owners", pa.binary())])
_SQL = {pa.int64(): "bigint", pa.int32(): "int", pa.binary(): "binary"}


def _batch(rows: int, columns: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c := columns.get(f.name), pa.Array) else pa.array(c or [None] * rows, f.type)
         for f in _SCHEMA], schema=_SCHEMA)


def _count_shared(table: pa.Table) -> pa.Table:
    """For one bucket: how many of the seeds of each document other batches have.
    One row for each batch, its documents and counts packed."""
    places = table.column("place").to_pylist()
    seeds = [np.frombuffer(x, np.uint32) for x in table.column("seeds").to_pylist()]
    owners = np.concatenate([np.frombuffer(x, np.uint16) for x in table.column("owners").to_pylist()])
    row = np.repeat(np.arange(len(places)), list(map(len, seeds)))
    seed = np.concatenate(seeds)
    order = np.argsort(seed, kind="stable")
    first = np.flatnonzero(np.r_[True, np.diff(seed[order]) != 0])
    often = np.diff(np.r_[first, len(seed)])
    # A batch sends each seed once.  What several of its documents have is counted there.
    here = owners[order] == SHARED_HERE
    counted = order[np.repeat(often > 1, often) & ~here]
    keys, counts = np.unique(row[counted] * DOCS_PER_BATCH + owners[counted], return_counts=True)
    row, owners, counts = keys // DOCS_PER_BATCH, (keys % DOCS_PER_BATCH).astype(np.uint16), counts.astype(np.uint32)
    cuts = np.flatnonzero(np.r_[True, row[1:] != row[:-1], True]) if len(row) else np.zeros(1, int)
    spans = list(zip(cuts[:-1], cuts[1:]))
    return pa.table({"place": pa.array([places[row[a]] for a, _ in spans], pa.int64()),
                     "owners": pa.array([owners[a:b].tobytes() for a, b in spans], pa.binary()),
                     "counts": pa.array([counts[a:b].tobytes() for a, b in spans], pa.binary())})


def _add_counts(table: pa.Table) -> pa.Table:
    """For one batch: the counts of its documents, added over all buckets."""
    owners, counts = (np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
                      for name, kind in (("owners", np.uint16), ("counts", np.uint32)))
    total = np.bincount(owners, counts).astype(np.int64)
    found = np.flatnonzero(total)
    return pa.table({"place": pa.array(found + table.column("place")[0].as_py()), "elsewhere": pa.array(total[found])})


class _Store:
    """Tables of one run, written once under the shared folder and read back."""

    def __init__(self, spark):
        self.spark, self.base, self.tables = spark, new_work_path(spark, "jaccard"), []

    def save(self, df: DataFrame) -> DataFrame:
        df.write.parquet(path := f"{self.base}/{len(self.tables)}")
        self.tables.append(self.spark.read.parquet(path))
        return self.tables[-1]

    def drop(self, table: DataFrame) -> None:
        """Delete the files of a saved table that no later step reads."""
        number = next(k for k, saved in enumerate(self.tables) if saved is table)
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.base}/{number}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _seats(sets: DataFrame, percent: int, store: _Store) -> DataFrame:
    """(region, sets, node, size, first, shared): for each set its rarest shingles,
    as many as must hold one that a partner has among its own, without those that
    no other set has.  ``sets`` counts the sets that have the shingle.  ``first``
    marks those that suffice for partners of the same size or larger.  ``shared``
    counts, by part of the hash range, the shingles that some other set has."""
    posts = sets.select("node", F.size("shingles").alias("size"), F.explode("shingles").alias("region"))
    common = store.save(posts.groupBy("region").agg(F.count("*").alias("sets")).where("sets > 1"))
    ranked = (posts.join(common, "region").groupBy("node", "size")
              .agg(F.sort_array(F.collect_list(F.struct("sets", "region"))).alias("rare"),
                   F.array(*(F.count_if(F.pmod("region", F.lit(PARTS)) == k).cast("int") for k in range(PARTS))).alias("shared")))
    overlap = F.ceil(F.col("size") * percent / 100)
    keep = F.size("rare") - overlap + 1
    kept = ranked.where(keep > 0).select(
        "node", "size", "shared", F.size("rare").alias("rare"),
        F.posexplode(F.slice("rare", 1, keep.cast("int"))).alias("place", "seat"))
    overlap_with_larger = F.ceil(F.col("size") * 2 * percent / (100 + percent))
    return kept.select("seat.region", "seat.sets", "node", "size",
                       (F.col("place") <= F.col("rare") - overlap_with_larger).alias("first"), "shared")


def _distances(pairs: DataFrame, sets: DataFrame, store: _Store) -> DataFrame:
    """``pairs`` (node, pivot) with ``common`` and ``joint``, the sizes of the
    intersection and the union.

    The pairs are stored first: Spark then knows their size, and while they are
    few it picks their sets out of all sets without moving the others."""
    pairs = store.save(pairs)
    used = sets.join(pairs.select(F.explode(F.array("node", "pivot")).alias("node")), "node", "left_semi")
    ours = used.select("node", F.col("shingles").alias("_ours"))
    theirs = used.select(F.col("node").alias("pivot"), F.col("shingles").alias("_theirs"))
    common = F.size(F.array_intersect("_ours", "_theirs"))
    return store.save(pairs.join(ours, "node").join(theirs, "pivot")
                      .select("node", "pivot", common.alias("common"),
                              (F.size("_ours") + F.size("_theirs") - common).alias("joint")))


def _links(sets: DataFrame, percent: int, store: _Store) -> DataFrame | None:
    """(src, dst) pairs that link, enough to connect every component."""
    linked = F.col("common") * 100 >= F.col("joint") * percent
    seats = store.save(_seats(sets, percent, store))
    # Regions with the same documents are one region: the rarest, as linked sets
    # are sure to be ``first`` only in the first region that they share.
    regions = (seats.groupBy("region").agg(
        F.count("*").alias("n"), F.min("node").alias("pivot"), F.max("node").alias("last"), F.max("first").alias("open"),
        F.min("sets").alias("sets"),
        F.bit_xor(F.xxhash64("node")).alias("a"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("b"))
        .where("pivot < last AND open").groupBy("n", "pivot", "a", "b")
        .agg(F.min(F.struct("sets", "region"))["region"].alias("region")))
    seats = store.save(seats.join(store.save(regions.select("region", "pivot")), "region")
                       .where("node <> pivot").drop("sets"))
    measured = _distances(seats.select("node", "pivot").distinct(), sets, store)
    links = measured.where(linked).select(F.col("node").alias("src"), F.col("pivot").alias("dst"))
    labels = links.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("label"))
    # The small term keeps distances of exactly one ring width on one side.
    ring = F.floor((1 - F.col("common") / F.col("joint")) * 100 / max(1, 100 - percent) + 1e-9)
    # The pivots have met all of their region and leave it.
    seats = seats.join(measured, ["node", "pivot"]).select(
        "region", "node", "size", "first", "shared", ring.cast("int").alias("ring"))
    # In no part do two sets have more in common than either shares with any other.
    most = sum(F.least(F.col("shared")[k], F.col("pivot_shared")[k]) for k in range(PARTS))
    smaller_first = (F.col("first") | (F.col("size") > F.col("pivot_size"))) & (
        F.col("pivot_first") | (F.col("pivot_size") > F.col("size")))
    possible = smaller_first & (most * 100 >= (F.col("size") + F.col("pivot_size") - most) * percent)
    found, pivots = [links], 1
    while True:
        pivots *= 2
        labels = store.save(labels)
        members = store.save(seats.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")))
        open_regions = store.save(members.groupBy("region").agg(
            F.count("*").alias("n"), F.min("label").alias("low"), F.max("label").alias("high"),
            F.min(F.struct(F.xxhash64("node"), "node"))["node"].alias("next"))
            .where("low < high").select("region", "n", "next"))
        if open_regions.isEmpty():
            return _union(found)
        members = store.save(members.join(open_regions, "region").withColumn(
            "chosen", (F.col("node") == F.col("next"))
            | (F.pmod(F.xxhash64("node"), F.lit(1 << 30)) < F.lit(pivots * float(1 << 30)) / F.col("n")))
            .drop("n", "next"))
        chosen = members.where("chosen").select(
            "region", F.col("node").alias("pivot"), F.col("label").alias("pivot_label"),
            F.col("size").alias("pivot_size"), F.col("first").alias("pivot_first"),
            F.col("shared").alias("pivot_shared"),
            F.explode(F.array(F.col("ring") - 1, F.col("ring"), F.col("ring") + 1)).alias("ring"))
        pairs = (members.join(chosen, ["region", "ring"]).where((F.col("label") != F.col("pivot_label")) & possible)
                 .select("node", "pivot").distinct())
        new = _distances(pairs, sets, store).where(linked).select(F.col("node").alias("src"), F.col("pivot").alias("dst"))
        found.append(new)
        # Whoever links to a pivot takes the smallest label around it.
        known = members.select("node", "label").distinct()
        offers = (new.join(known.select(F.col("node").alias("dst"), "label"), "dst").groupBy(F.col("src").alias("node"))
                  .agg(F.min("label").alias("label")))
        labels = labels.unionByName(offers).groupBy("node").agg(F.min("label").alias("label"))
        seats = members.where(~F.col("chosen")).select("region", "node", "size", "first", "shared", "ring")


def _union(parts: list[DataFrame]) -> DataFrame:
    joined = parts[0]
    for part in parts[1:]:
        joined = joined.unionByName(part)
    return joined


def near_duplicates(docs: DataFrame, percent: int = PERCENT, width: int = SHINGLE_WORDS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row.

    Two documents link when the Jaccard similarity of their shingle sets is at
    least ``percent`` hundredths; ``component_id`` is the smallest id reachable
    by links.  Null and empty texts have no shingles and link with nothing.
    Rows that share an id are one document, linked by any of its texts; rows
    without an id have no component."""
    spark = docs.sparkSession
    store = _Store(spark)
    named = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    seeds = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # About one seed in 20 bytes of text.
    scanned = store.save(_scan(named, max(1, math.ceil(seeds / 20 / SEEDS_PER_BUCKET)), percent, width))
    rows = store.save(scanned.where("size IS NOT NULL").select("doc_id", "size", "set_key", "shared", "place"))
    elsewhere = (scanned.where("bucket IS NOT NULL").select("bucket", "place", "seeds", "owners")
                 .groupBy("bucket").applyInArrow(_count_shared, "place bigint, owners binary, counts binary")
                 .groupBy("place").applyInArrow(_add_counts, "place bigint, elsewhere bigint"))
    # Any partner has one in EXTRA of the shared shingles among its own seeds.
    # The first of equal sets in a batch counts for all; copies in several
    # batches count as shared, which keeps a document too many at worst.
    enough = F.col("shared") + F.coalesce("elsewhere", F.lit(0)) >= F.ceil(F.ceil(F.col("size") * percent / 100) / EXTRA)
    classes = store.save(rows.where("size > 0 AND doc_id IS NOT NULL").join(elsewhere, "place", "left")
                         .groupBy("set_key", "size").agg(F.min("doc_id").alias("node"), F.max(enough).alias("open")))
    store.drop(scanned)

    def sets_of(batches):
        for part in slices(batches):
            found = [shingles(text, width).view(np.int64) for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({"node": part.column("doc_id"),
                                              "shingles": pa.array(found, pa.list_(pa.int64()))})

    left = named.join(classes.where("open").select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi")
    sets = store.save(map_texts(left, sets_of, "node bigint, shingles array<bigint>").where(F.size("shingles") > 0))
    # An id with several texts links them.
    repeated = (rows.where("size > 0 AND doc_id IS NOT NULL").groupBy("doc_id")
                .agg(F.min("set_key").alias("low"), F.max("set_key").alias("high")).where("low < high").select("doc_id"))
    same = rows.join(repeated, "doc_id").join(classes, ["set_key", "size"]).select(
        F.col("doc_id").alias("src"), F.col("node").alias("dst"))
    components = connected_components(_links(sets, percent, store).unionByName(same))
    placed = classes.join(components, "node", "left").select(
        "set_key", "size", F.coalesce("component", "node").alias("component_id"))
    return rows.join(placed, ["set_key", "size"], "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def keep_one_each(docs: DataFrame, groups: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id names a component of ``groups``: one
    document of each, and all rows without an id."""
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(kept, id_col, "left_semi").unionByName(docs.where(F.col(id_col).isNull()))
