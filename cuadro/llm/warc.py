"""Derived WARC records: metadata and plain text of HTTP responses.

Each response gives two records that name it in ``WARC-Refers-To``: a metadata
record with the source's headers, digests, title and links, and a conversion
record with the page's text.  Identifiers follow from the source's, so a run
that is repeated gives the same records.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadro.llm.batches import slices
from cuadro.session import ship_package

UNSEEN = {"script", "style", "template", "noscript"}
BLOCKS = set("address article aside blockquote br dd div dl dt figure footer form h1 h2 h3 h4 h5 h6 head header hr li "
             "main nav ol p pre section table td th title tr ul".split())
RECORD = "record_id string, type string, refers_to string, target_uri string, headers string, content string"


class PageReader(HTMLParser):
    """The visible text of a page by lines, its title and its links."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parts, self.title, self.links, self.unseen, self.in_title = [], [], [], None, False
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag in UNSEEN:
            self.unseen = self.unseen or tag
        elif tag == "title":
            self.in_title = True
        elif tag == "a" and (href := dict(attrs).get("href")):
            self.links.append(" ".join(href.split()))
        if tag in BLOCKS:
            self.parts.append("\n")

    def handle_endtag(self, tag):
        if tag == self.unseen:
            self.unseen = None
        self.in_title = self.in_title and tag != "title"
        if tag in BLOCKS:
            self.parts.append("\n")

    def handle_data(self, data):
        if self.in_title:
            self.title.append(data)
        elif not self.unseen:
            self.parts.append(data)

    def text(self) -> str:
        lines = (" ".join(line.split()) for line in "".join(self.parts).split("\n"))
        return "\n".join(line for line in lines if line)


def digest(content: str) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content.encode("utf-8", "replace")).digest()).decode()


def fields(pairs) -> str:
    """Header lines; names without a value are left out, and a value with line
    breaks stays on one line."""
    return "".join(f"{name}: {' '.join(str(value).splitlines())}\r\n" for name, value in pairs if value is not None)


def derived_records(source_id: str, target_uri: str | None, http_headers: str | None, payload: str | None,
                    created: str) -> list[tuple]:
    """The metadata and the conversion record of one response."""
    payload = payload or ""
    page, source_digest = PageReader(payload), digest(payload)
    about = fields([
        ("title", " ".join("".join(page.title).split()) or None), ("source-payload-digest", source_digest),
        ("source-payload-length", len(payload.encode("utf-8", "replace"))),
        *(("source-header", line) for line in (http_headers or "").splitlines() if line.strip()),
        *(("outlink", link) for link in page.links)])
    records = []
    for kind, content_type, content in (("metadata", "application/warc-fields", about),
                                        ("conversion", "text/plain; charset=utf-8", page.text())):
        record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id} {kind}')}>"
        headers = "WARC/1.1\r\n" + fields([
            ("WARC-Type", kind), ("WARC-Record-ID", record_id), ("WARC-Date", created),
            ("WARC-Refers-To", source_id), ("WARC-Target-URI", target_uri),
            ("WARC-Block-Digest", digest(content)), ("Content-Type", content_type),
            ("Content-Length", len(content.encode("utf-8", "replace")))])
        records.append((record_id, kind, source_id, target_uri, headers, content))
    return records


def derive_records(responses: DataFrame, created: str) -> DataFrame:
    """Two records for each response (record_id, target_uri, http_headers, payload).

    ``created`` is the date of the new records, in UTC as WARC writes it.  A
    null payload is an empty page; a null address or header is left out.
    Responses without a record id are skipped, as nothing could refer to them."""
    ship_package(responses.sparkSession)

    def work(batches):
        for part in slices(batches):
            rows = [r for source in part.to_pylist() for r in derived_records(*source.values(), created)]
            columns = zip(*rows) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns],
                                             [c.split()[0] for c in RECORD.split(", ")])

    return (responses.where(F.col("record_id").isNotNull())
            .select("record_id", "target_uri", "http_headers", "payload").mapInArrow(work, RECORD))


def page_responses(pages: DataFrame) -> DataFrame:
    """Stored pages (page_id, url, html) as responses without HTTP headers, each with
    an identifier made from all three.  Repeated rows are the same response."""
    known = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    key = F.md5(F.concat_ws(" ", known("page_id"), known("url"), F.md5(known("html").cast("binary"))).cast("binary"))
    part = lambda start, length: F.substring(key, start, length)
    name = F.concat_ws("-", part(1, 8), part(9, 4), part(13, 4), part(17, 4), part(21, 12))
    return pages.select(F.concat(F.lit("<urn:uuid:"), name, F.lit(">")).alias("record_id"),
                        F.col("url").alias("target_uri"), F.lit(None).cast("string").alias("http_headers"),
                        F.col("html").alias("payload"))


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as WARC files under ``path``, which must be new."""
    (records.select(F.concat("headers", F.lit("\r\n"), "content").alias("value"))
     .write.option("lineSep", "\r\n\r\n").text(path))
