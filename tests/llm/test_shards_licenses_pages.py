"""Hilbert shards, licence notices and derived WARC records."""

from __future__ import annotations

import hashlib
import itertools
import textwrap
import zlib
from collections import Counter

import pytest

from cuadro.llm import hilbert, licenses, warc
from cuadro.session import new_work_path
from tests.llm.conftest import make_text


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_the_curve_visits_every_cell_by_single_steps(dimensions, bits):
    cells = list(itertools.product(range(1 << bits), repeat=dimensions))
    assert hilbert.curve_table(dimensions, bits) == [hilbert.curve_index(c, bits) for c in cells]
    order = sorted(cells, key=lambda c: hilbert.curve_index(c, bits))
    assert sorted(hilbert.curve_index(c, bits) for c in cells) == list(range(len(cells)))
    assert all(sum(abs(x - y) for x, y in zip(a, b)) == 1 for a, b in itertools.pairwise(order))


def corpus(spark):
    rows = [(k, "copy" if k % 3 == 0 else f"text {k} " * (k % 50), ["en", "fr", "de", None][k % 4], f"src{k % 9}", k)
            for k in range(997)] + [(5, None, "en", None, 1), (5, None, "en", None, 1), (None, "", None, "", None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")


def test_shards_differ_by_one_row_and_slots_have_no_gaps(spark):
    docs = corpus(spark).selectExpr("*", "1 AS shard", "2 AS size", "3 AS position")
    rows = hilbert.assign_shards(docs, 7).collect()
    counts = Counter(r["shard"] for r in rows)
    assert len(rows) == 1000 and set(counts) == set(range(7)) and max(counts.values()) - min(counts.values()) <= 1
    for shard, n in counts.items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(n))
    texts = [(r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()]
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == Counter(
        (i, len(t) + 8, zlib.crc32(t)) for i, t in texts)


def test_statistics_prune_more_shards_than_an_even_spread(spark):
    """Shards whose ranges of language, source and size admit a row, over all rows."""
    docs = corpus(spark).where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    path = new_work_path(spark, "shards")
    hilbert.write_shards(docs, hilbert.assign_shards(docs, 24), path)
    rows = [(r["shard"], (r["lang"] or "", r["source"], len(r["text"] or ""))) for r in spark.read.parquet(path).collect()]
    assert len(rows) == docs.count()

    def admitted(shards):
        kept = {}
        for shard, key in shards:
            kept.setdefault(shard, []).append(key)
        ranges = [[(min(v), max(v)) for v in zip(*keys)] for keys in kept.values()]
        return sum(all(low <= v <= high for v, (low, high) in zip(key, r)) for _, key in shards for r in ranges) / len(rows)

    assert admitted(rows) < 0.4 * admitted([(key[2] * 31 % 24 if k % 2 else k % 24, key) for k, (_, key) in enumerate(rows)])


def test_few_or_no_rows(spark):
    docs = corpus(spark)
    assert hilbert.assign_shards(docs.limit(0), 24).count() == 0
    assert sorted(r["slot"] for r in hilbert.assign_shards(docs.limit(3), 24).collect()) == [0, 0, 0]


def dice(a, b):
    pairs = lambda t: set(itertools.pairwise("".join(c.lower() if c.isalnum() else " " for c in t).split()))
    return 2 * len(pairs(a) & pairs(b)) / max(1, len(pairs(a)) + len(pairs(b)))


def test_notices_are_found_by_line_and_as_a_whole(docs_of):
    mit = next(t for n, t in licenses.TEMPLATES if n == "MIT" and "hereby" in t)
    texts = {1: "Some prose.\nLicensed under the Apache License, Version 2.0.\nMore.", 2: mit, 3: mit.replace(". ", ".\n"),
             4: "licensed under apache", 5: None, 6: "", 7: "\n\n", 8: "Released under the MIT license", 9: "word " * 50_000,
             10: "LICENSED UNDER CC-BY-NC 4.0!", 11: "This work was licensed under the GNU General Public License version 3"}
    docs = docs_of(list(texts.items()) + [(None, texts[8]), (8, texts[8])], extra=["line", "license", "pairs"])
    rows = [tuple(r) for r in licenses.scan_licenses(docs).collect()]
    want = []
    for doc_id, text in [*texts.items(), (None, texts[8]), (8, texts[8])]:
        lines = (text or "").split("\n")
        for line, passage in enumerate([text if len(lines) > 1 else "", *lines]):
            score, name = min((-dice(passage or "", t), n) for n, t in licenses.TEMPLATES)
            if -score >= licenses.LEAST_DICE:
                want.append((doc_id, line, name, pytest.approx(-score)))
    assert sorted(rows, key=str) == sorted(want, key=lambda r: str((*r[:3],)))
    assert {(1, 2), (2, 1), (3, 0), (8, 1), (10, 1), (11, 1)} <= {r[:2] for r in rows}
    assert not {4, 5, 6, 7, 9} & {r[0] for r in rows} and licenses.scan_licenses(docs_of([])).count() == 0


def test_notices_within_lines_and_over_several_lines(docs_of, rng):
    """The files around the notices are made up for the test."""
    wrapped = lambda text, mark: "\n".join(mark + line for line in textwrap.wrap(text, 76))
    long = [(name, text) for name, text in licenses.TEMPLATES if len(text) > 150]
    texts, want = {}, set()
    for k, (name, text) in enumerate(long):
        texts[k] = f"{make_text(rng, 30)}\n{wrapped(text, ' * ')}\n{make_text(rng, 300)}"
        want.add((k, 2, name))
    texts[20] = "Copyright (c) 2020 Foo Inc. Released under the MIT License."
    texts[21] = "One part is licensed under CC BY 4.0. " + make_text(rng, 9) + " Released under the MIT\nLicense. " + make_text(rng, 9)
    texts[22] = "\n\n".join([make_text(rng, 20), wrapped(long[0][1], "# "), make_text(rng, 20), wrapped(long[0][1], "# ")])
    texts[23] = make_text(rng, 200) + " the software the software under the license"
    again = 3 + len(textwrap.wrap(long[0][1], 76)) + 3
    want |= {(20, 1, "MIT"), (21, 1, "CC-BY-4.0"), (21, 1, "MIT"), (22, 3, long[0][0]), (22, again, long[0][0])}
    rows = [tuple(r)[:3] for r in licenses.scan_licenses(docs_of(texts)).collect()]
    assert sorted(rows) == sorted(want)


PAGE = ("<html><head><title>A &amp; B</title><style>p{}</style><script>var a='</p>';</script></head><body><p>One <b>two</b>"
        "<br>three<a href='/x?a=1&amp;b'>four</a></p><!-- no --><div>f&uuml;nf</div></body></html>")


def test_records_refer_to_their_response(spark):
    rows = [("<urn:uuid:1>", "http://a.example/", "Content-Type: text/html\r\nServer: x\r\n", PAGE),
            ("<urn:uuid:2>", None, None, None), (None, "http://b.example/", None, PAGE), ("<urn:uuid:3>", "", "", "<p" * 20_000)]
    responses = spark.createDataFrame(rows, "record_id string, target_uri string, http_headers string, payload string")
    records = warc.derive_records(responses.selectExpr("*", "1 AS type"), "2024-05-01T00:00:00Z")
    got = {(r["refers_to"], r["type"]): r for r in records.collect()}
    assert set(got) == {(f"<urn:uuid:{k}>", t) for k in (1, 2, 3) for t in ("metadata", "conversion")}
    text, about = got["<urn:uuid:1>", "conversion"], got["<urn:uuid:1>", "metadata"]
    assert text["content"] == "One two\nthreefour\nfünf"
    assert "WARC-Refers-To: <urn:uuid:1>\r\n" in text["headers"] and "Content-Length: 23\r\n" in text["headers"]
    assert about["content"].splitlines() == [
        "title: A & B", f"source-payload-digest: {warc.digest(PAGE)}", f"source-payload-length: {len(PAGE.encode())}",
        "source-header: Content-Type: text/html", "source-header: Server: x", "outlink: /x?a=1&b"]
    assert got["<urn:uuid:2>", "conversion"]["content"] == "" and "Target" not in got["<urn:uuid:2>", "metadata"]["headers"]
    assert len({r["record_id"] for r in got.values()}) == 6
    assert warc.digest("") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ" and hashlib.sha1(b"").digest()


def test_written_files_hold_whole_records(spark):
    pages = spark.createDataFrame([(k, f"http://a.example/{k}", PAGE) for k in range(20)] + [(None, None, None)],
                                  "page_id bigint, url string, html string")
    records = warc.derive_records(warc.page_responses(pages), "2024-05-01T00:00:00Z")
    path = new_work_path(spark, "warc")
    warc.write_warc(records, path)
    left = "".join(r["value"] for r in spark.read.text(path, wholetext=True).collect()).encode()
    found = 0
    while left:
        head, left = left.split(b"\r\n\r\n", 1)
        size = int(next(h for h in head.split(b"\r\n") if h.startswith(b"Content-Length")).split(b": ")[1])
        assert head.startswith(b"WARC/1.1\r\n") and left[size:size + 4] == b"\r\n\r\n"
        left, found = left[size + 4:], found + 1
    assert found == 42


def test_each_row_is_written_once(spark):
    rows = [(1, "uno", "a"), (1, "uno", "b"), (1, "dos", "c"), (None, "tres", "d"), (None, None, "e"), (2, None, "f"), (None, "tres", "g")]
    docs = spark.createDataFrame([(i, t, "es", s, 7) for i, t, s in rows], "doc_id bigint, text string, lang string, source string, shard int")
    path = new_work_path(spark, "shards")
    hilbert.write_shards(docs, hilbert.assign_shards(docs, 3), path)
    stored = spark.read.parquet(path)
    assert sorted((r["source"], r["doc_id"], r["text"]) for r in stored.collect()) == [(s, i, t) for i, t, s in rows]
    assert sorted(r["count"] for r in stored.groupBy("shard").count().collect()) == [2, 2, 3]


def test_records_of_odd_pages(spark):
    pages = [(None, "http://a/", "<p>x"), (None, "http://a/", "<p>y"), (None, None, None), (3, "http://a/\r\nWARC-Type: response", "z"),
             (3, "http://b/", "z"), (3, "http://b/", "z")]
    responses = warc.page_responses(spark.createDataFrame(pages, "page_id bigint, url string, html string"))
    records = warc.derive_records(responses, "2024-05-01T00:00:00Z").collect()
    # The repeated page is the same response, so its records are the same too.
    assert len(records) == 12 and len({r["record_id"] for r in records}) == 10
    for r in records:
        names = [line.split(":")[0] for line in r["headers"].split("\r\n")[1:] if line]
        assert len(names) == len(set(names)) and "source-header" not in r["content"]
    assert warc.derive_records(responses.limit(0), "2024-05-01T00:00:00Z").count() == 0
