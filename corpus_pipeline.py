"""From raw documents to token ids, in five stages.

Poor documents go, then near duplicates, then copies of benchmark items;
personal data is masked, and what is left is encoded.  Each stage is stored as
Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadro.llm import bpe, decontaminate, jaccard, pii, quality
from cuadro.llm.batches import tokenizer_json
from cuadro.llm.jobs import BYTE_TOKENIZER
from cuadro.session import new_work_path
from cuadro.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality ranking accepts, learnt from ``labels``.

    Null and empty texts are judged like others; repeated rows share one fate."""
    labels = read_table(spark, root, "labels")
    labelled = docs.join(F.broadcast(quality.choose_labels(labels)), "doc_id", "left_semi")
    return quality.keep_good(docs, quality.fit_quality(quality.text_statistics(labelled), labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates.

    Texts without words are duplicates of nothing and stay."""
    return jaccard.keep_one_each(docs, jaccard.near_duplicates(docs))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a copy of a ``benchmark`` item; null texts hold none."""
    copies = decontaminate.find_benchmark_copies(docs, read_table(spark, root, "benchmark"))
    return decontaminate.drop_benchmark_copies(docs, copies)


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, identifiers in their texts replaced by their kind; null texts
    stay null."""
    return pii.mask_personal_data(docs).withColumn("n_chars", F.char_length("text").cast("bigint"))


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """(doc_id, n_tokens, ids): token ids as little-endian 32-bit integers."""
    coded = bpe.encode_documents(docs, tokenizer_json(BYTE_TOKENIZER))
    return coded.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), "ids")


STAGES = [
    ("keep good documents", keep_good_documents),
    ("drop near duplicates", drop_near_duplicates),
    ("drop benchmark copies", drop_benchmark_copies),
    ("mask personal data", mask_personal_data),
    ("encode tokens", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``root``."""
    data, path = read_table(spark, root, "documents"), new_work_path(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, data, root).write.parquet(f"{path}/{k}")
        data = spark.read.parquet(f"{path}/{k}")
    return data
