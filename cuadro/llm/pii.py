"""Personal data in plain and in disguised form, with source offsets.

Plain identifiers are matched in the text as it stands.  Disguised ones are
matched in a normalised copy: one transducer maps look-alike letters and digits
to ASCII, a second rewrites spelled digits and "at"/"dot" disguises and keeps
where each rewrite came from, so spans found in the copy map back to the source.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadro.llm.batches import map_texts, slices
from cuadro.session import ship_package

KINDS = ("email", "ip", "card", "phone")
SPAN_TYPE = "array<struct<kind:string,start:bigint,end:bigint,disguised:boolean>>"

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Every number-like identifier lies within one run of these characters.
NUMERIC_RUN = re.compile(r"[0-9+][0-9 ().+-]*")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Cyrillic and Greek letters that look like the Latin letters below them.
LOOKALIKES = str.maketrans(
    "аеорсухіјѕԁԛԝАВЕКМНОРСТХІЈЅαονικρΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
    "aeopcyxijsdqwABEKMHOPCTXIJSaovikpABEZHIKMNOPTYX")
#: Full-width ASCII, U+FF01 to U+FF5E.
LOOKALIKES |= {0xFF01 + k: 0x21 + k for k in range(94)}
LOOKALIKE = re.compile("[" + "".join(map(chr, LOOKALIKES)) + "]")

#: Digits as spelled in English, Spanish, French and German.
SPELLED = {
    "zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4",
    "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
    "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4",
    "cinco": "5", "seis": "6", "siete": "7", "ocho": "8", "nueve": "9",
    "zéro": "0", "un": "1", "deux": "2", "trois": "3", "quatre": "4",
    "cinq": "5", "sept": "7", "huit": "8", "neuf": "9",
    "null": "0", "eins": "1", "zwei": "2", "drei": "3", "vier": "4",
    "fünf": "5", "sechs": "6", "sieben": "7", "acht": "8", "neun": "9",
}
_DIGIT = "(?:" + "|".join(sorted(SPELLED, key=len, reverse=True)) + ")"
#: Rewrites: zero-width characters; bracketed or spoken "at" and "dot"; spoken
#: "plus"; runs of three or more spelled digits.
REWRITE = re.compile(
    r"(?P<hidden>[\u200b-\u200d\u2060\ufeff]+)"
    r"|(?P<at> ?[\[({<] ?(?:at|@) ?[\])}>] ?|(?<=[a-z0-9]) at (?=[a-z0-9-]+(?: dot | ?[\[({<] ?dot)))"
    r"|(?P<dot> ?[\[({<] ?(?:dot|\.) ?[\])}>] ?|(?<=[a-z0-9]) dot (?=[a-z0-9]))"
    rf"|(?P<plus>\bplus (?={_DIGIT}\b|[0-9]))"
    rf"|(?P<digits>\b{_DIGIT}(?:[ -]{_DIGIT}){{2,}}\b)", re.IGNORECASE)
SPELLED_DIGIT = re.compile(_DIGIT, re.IGNORECASE)
REPLACEMENT = {"hidden": "", "at": "@", "dot": ".", "plus": "+"}
#: A text without any of these has nothing to rewrite.
MARKS = re.compile(r"[\u200b-\u200d\u2060\ufeff]|[\[({<] ?(?:at|dot|@|\.)", re.IGNORECASE)
SPOKEN = frozenset(SPELLED) | {"dot"}


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping addresses: from each @ the name extends left as
    far as its characters go, but not into the address before."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind number, start, end) of the identifiers in ``text`` as it stands."""
    found = [(0, a, b) for a, b in emails(text)]
    for run in NUMERIC_RUN.finditer(text):
        first, last = run.span()
        if last - first < 7:
            continue
        for m in IP.finditer(text, first, last):
            parts = [p.lstrip("0") for p in m[0].split(".")]
            if all(len(p) < 3 or len(p) == 3 and p <= "255" for p in parts):
                found.append((1, *m.span()))
        for m in CARD.finditer(text, first, last):
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                found.append((2, *m.span()))
        for m in PHONE.finditer(text, first, last):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append((3, *m.span()))
    return sorted(found)


def normalised(text: str) -> tuple[str, list[tuple[int, int, int, int]]]:
    """``text`` without disguises, and its rewrites as (start and end in the
    result, start and end in ``text``)."""
    if not text.isascii():
        text = text.translate(LOOKALIKES)
    out, rewrites, at, length = [], [], 0, 0
    for m in REWRITE.finditer(text):
        new = REPLACEMENT.get(m.lastgroup)
        if new is None:
            new = "".join(SPELLED[d.lower()] for d in SPELLED_DIGIT.findall(m[0]))
        out += [text[at:m.start()], new]
        length += m.start() - at
        rewrites.append((length, length + len(new), *m.span()))
        length, at = length + len(new), m.end()
    return "".join([*out, text[at:]]), rewrites


def source_offset(offset: int, rewrites: list[tuple[int, int, int, int]], starts: list[int], end: bool) -> int:
    """Where ``offset`` of the normalised text lies in the source.  Offsets
    inside a rewrite widen to the whole of it."""
    k = bisect_right(starts, offset - end) - 1
    if k < 0:
        return offset
    a, b, source_a, source_b = rewrites[k]
    if offset - end < b:
        return source_b if end else source_a
    return source_b + offset - b


def is_disguised(text: str) -> bool:
    return bool(MARKS.search(text) or not SPOKEN.isdisjoint(text.lower().replace("-", " ").split())
                or not text.isascii() and LOOKALIKE.search(text))


def find_spans(text: str) -> list[tuple[int, int, int, bool]]:
    """(kind number, start, end, disguised) of all identifiers, in that order.

    A disguised one is left out where a plain one of its kind covers it."""
    plain = plain_spans(text)
    found = [(*span, False) for span in plain]
    if is_disguised(text):
        clean, rewrites = normalised(text)
        starts = [r[0] for r in rewrites]
        for kind, a, b in plain_spans(clean):
            a, b = source_offset(a, rewrites, starts, False), source_offset(b, rewrites, starts, True)
            if not any(k == kind and x <= a and b <= y for k, x, y in plain):
                found.append((kind, a, b, True))
    return sorted(found)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, spans) for every row: identifiers by kind, then start, in code
    points with exclusive ends.  Null and empty texts have an empty array;
    repeated rows give repeated results."""

    def work(batches):
        for part in slices(batches):
            spans = [[{"kind": KINDS[k], "start": a, "end": b, "disguised": d} for k, a, b, d in find_spans(text)]
                     for text in part.column("text").to_pylist()]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()),
                                       ("end", pa.int64()), ("disguised", pa.bool_())]))
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "spans": pa.array(spans, kind)})

    return map_texts(docs, work, f"doc_id bigint, spans {SPAN_TYPE}", id_col, text_col)


def masked(text: str) -> str:
    """``text`` with each identifier replaced by its kind in brackets.  Where
    identifiers overlap, the first one names the joint span."""
    out, at = [], 0
    for kind, a, b, _ in sorted(find_spans(text), key=lambda s: (s[1], -s[2])):
        if a >= at:
            out += [text[at:a], f"[{KINDS[kind].upper()}]"]
        at = max(at, b)
    return "".join([*out, text[at:]]) if out else text


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs``, identifiers in the text masked.  A null
    text stays null."""
    ship_package(docs.sparkSession)

    def work(batches):
        for part in slices(batches):
            texts = [None if t is None else masked(t) for t in part.column("_text").to_pylist()]
            yield part.set_column(part.schema.get_field_index("_text"), "_text", pa.array(texts, pa.string()))

    columns = [F.col(f"`{c}`").alias("_text" if c == text_col else f"_c{k}") for k, c in enumerate(docs.columns)]
    narrow = docs.select(*columns)
    return narrow.mapInArrow(work, narrow.schema).toDF(*docs.columns)
