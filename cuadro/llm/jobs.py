"""Corpus jobs over the tables of a folder: one function for each report.

Every job reads whole tables and returns one row per document, vector, record
or match.  Tokenizer files are looked up in ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadro.llm import bpe, decontaminate, forest, hilbert, jaccard, licenses, pii, quality, token_files, warc
from cuadro.llm.batches import tokenizer_json
from cuadro.session import new_work_path
from cuadro.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SHARDS = 24
#: One document in three is held out of the quality labels.
HELD_OUT_PARTS, HELD_OUT_PART = 3, 1
#: One vector in twenty is searched for.
QUERY_STEP = 20


def token_positions(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents as ORC and report, from the files,
    each document's first token, token count and CRC-32."""
    path = new_work_path(spark, "tokens")
    token_files.write_token_files(read_table(spark, root, "documents"), tokenizer_json(WORD_TOKENIZER), path)
    return token_files.token_positions(spark, path)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Identifiers in each document: counts and a hash of those in plain form,
    and the places of all, disguised ones included."""
    found = pii.find_personal_data(read_table(spark, root, "documents"))
    plain = F.filter("spans", lambda s: ~s["disguised"])
    of_kind = lambda kind: F.filter(plain, lambda s: s["kind"] == kind)
    counts = [F.size(of_kind(kind)).cast("bigint").alias(f"n_{kind}") for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined(plain).cast("binary"), 256).alias("base_sha256"),
                        _joined(F.col("spans")).alias("spans"))


def page_records(spark: SparkSession, root: str) -> DataFrame:
    """A metadata and a plain-text WARC record for each stored page."""
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return warc.derive_records(warc.page_responses(read_table(spark, root, "pages")), now)


def curve_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards along a Hilbert curve through language, source
    and size, with row counts that differ by one at most."""
    assigned = hilbert.assign_shards(read_table(spark, root, "documents"), SHARDS)
    return assigned.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                           F.lit(None).cast("int").alias("grown_shard"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for each document, learnt from the labels of two thirds."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(HELD_OUT_PARTS)) == HELD_OUT_PART
    path = new_work_path(spark, "statistics")
    quality.text_statistics(read_table(spark, root, "documents")).write.parquet(path)
    stats = spark.read.parquet(path)
    model = quality.fit_quality(stats, read_table(spark, root, "labels").where(~held_out))
    return quality.score_statistics(stats, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode each document; report its token count and hashes of
    the ids and of the decoded text."""
    coded = bpe.encode_documents(read_table(spark, root, "documents"), tokenizer_json(BYTE_TOKENIZER), decode=True)
    return coded.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's shingle count and its group of near duplicates."""
    return jaccard.near_duplicates(read_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    vectors = read_table(spark, root, "embeddings")
    return forest.nearest(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Lines of documents that declare a licence."""
    return licenses.scan_licenses(read_table(spark, root, "documents"))


def benchmark_copies(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain benchmark items, exact or edited."""
    return decontaminate.find_benchmark_copies(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
