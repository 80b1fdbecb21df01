"""The whole pipeline on a small corpus with odd rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

import corpus_pipeline
from cuadro.llm import batches as batches_module
from cuadro.llm import bpe
from cuadro.llm.batches import held, map_texts, tokenizer_json
from tests.llm.conftest import make_text


def write(df, root, name):
    df.write.parquet(f"{root}/{name}.parquet")


def test_documents_that_stay(spark, docs_of, rng, tmp_path):
    root = str(tmp_path)
    good = {k: make_text(rng, 120).capitalize() + "." for k in range(40)}
    poor = {k: "!! ".join(make_text(rng, 30).upper().split()) for k in range(40, 80)}
    item = make_text(rng, 40)
    odd = [(100, good[0]), (101, good[1] + " fin"), (102, None), (103, None), (104, ""), (105, f"{good[2][:300]} {item}"), (None, good[3]),
           # Made up for the test.
           (106, make_text(rng, 100).capitalize() + ". Mail ana.perez@example.com.")]
    write(docs_of([*good.items(), *poor.items(), *odd]), root, "documents")
    labels = [(k, int(k < 40), 0) for k in range(80)] + [(None, 1, 0), (999, 1, None)]
    write(spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"), root, "labels")
    write(spark.createDataFrame([(1, item), (2, None)], "item_id bigint, text string"), root, "benchmark")
    rows = corpus_pipeline.run(spark, root).collect()
    ids = [r["doc_id"] for r in rows]
    assert set(range(40)) <= set(ids) and not set(range(40, 80)) & set(ids)
    assert not {100, 101, 105} & set(ids) and len(ids) == len(set(ids))
    coder = bpe.codec(tokenizer_json(corpus_pipeline.BYTE_TOKENIZER))
    texts = {r["doc_id"]: coder.decode(r["ids"]) for r in rows}
    assert all(texts[k] == good[k] for k in good) and "ana.perez" not in texts[106]
    assert all(r["n_tokens"] == len(np.frombuffer(r["ids"], np.uint32)) for r in rows)


def test_empty_tables(spark, docs_of, tmp_path):
    root = str(tmp_path)
    write(docs_of({}), root, "documents")
    write(spark.createDataFrame([], "doc_id bigint, quality int, toxic int"), root, "labels")
    write(spark.createDataFrame([], "item_id bigint, text string"), root, "benchmark")
    assert corpus_pipeline.run(spark, root).count() == 0


def test_workers_hold_things_for_one_stage(spark, docs_of):
    def count(batches):
        for batch in batches:
            held(str, len(batches_module._HELD))
            yield pa.RecordBatch.from_pydict({"kept": [len(batches_module._HELD)]})

    docs = docs_of({1: "uno"}).coalesce(1)
    # The stage itself and one thing, however many stages the worker has served.
    assert [map_texts(docs, count, "kept bigint").first()[0] for _ in range(3)] == [2, 2, 2]
