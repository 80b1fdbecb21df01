"""Licence notices and texts in documents, by Dice coefficient over word bigrams.

Each line of a document, and the document as a whole, is compared with licence
templates.  The coefficient bounds how far two sizes can differ, so a passage
meets only templates of about its own length.  Documents that hold enough of a
template's bigrams are also searched for passages that share a line with other
words or run over several lines.  All steps are Spark SQL expressions; the
templates are literals.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_DICE = 0.8

#: Licence identifiers with a notice or text by which each is commonly declared.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
     "in compliance with the License. You may obtain a copy of the License at "
     "http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
     "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
     "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies "
     "of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
     "conditions: The above copyright notice and this permission notice shall be included in all copies or "
     "substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS "
     "OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE "
     "AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR "
     "OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION "
     "WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
     "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
     "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
     "your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
     "MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
]


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def neighbours(of: Column) -> Column:
    """Pairs of neighbouring words in their order, from two words on."""
    return F.zip_with(F.slice(of, 1, F.size(of) - 1), F.slice(of, 2, F.size(of) - 1), lambda a, b: F.concat_ws(" ", a, b))


def bigrams(of: Column) -> Column:
    """Distinct pairs of neighbouring words, from two words on."""
    return F.array_distinct(neighbours(of))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is read."""
    return F.transform(F.array(value), use)[0]


def _passages(pairs: Column, template: Column, least_dice: float) -> Column:
    """(minus, span, first, license) of the passages of a text that are similar to
    a template: for each place of a template's pair, the best passage from there
    to another such place.  ``minus`` and ``span`` are the coefficient and the
    length, negative, so that the best passage sorts first."""
    theirs, n = template["pairs"], template["n"]

    def exact(passage: Column) -> Column:
        ours = F.array_distinct(F.slice(pairs, passage["first"] + 1, -passage["span"]))
        return F.struct((F.size(F.array_intersect(ours, theirs)) * -2.0 / (F.size(ours) + F.size(theirs))).alias("minus"),
                        passage["span"].alias("span"), passage["first"].alias("first"), template["license"].alias("license"))

    def best_from(places: Column) -> Column:
        return F.transform(places, lambda first, k: F.array_min(F.transform(
            F.slice(places, k + 1, n), lambda last, more: F.struct(
                ((more + 1) * -2.0 / (last - first + 1 + n)).alias("minus"), (first - last - 1).alias("span"),
                first.alias("first")))))

    places = F.filter(F.transform(pairs, lambda pair, k: F.when(F.array_contains(theirs, pair), k)), lambda k: k.isNotNull())
    similar = lambda passage: passage["minus"] <= -least_dice
    return F.filter(F.transform(F.filter(_once(places, best_from), similar), exact), similar)


def _apart(passages: Column, line_of: Column) -> Column:
    """The best passages that do not overlap, one for each line and licence."""
    def clash(a: Column, b: Column) -> Column:
        return ((a["first"] < b["first"] - b["span"]) & (b["first"] < a["first"] - a["span"])) | (
            (a["license"] == b["license"]) & (line_of[a["first"]] == line_of[b["first"]]))

    return F.aggregate(F.sort_array(passages), F.slice(passages, 1, 0), lambda kept, new: F.when(
        F.exists(kept, lambda old: clash(old, new)), kept).otherwise(F.concat(kept, F.array(new))))


def scan_licenses(docs: DataFrame, least_dice: float = LEAST_DICE, templates: list[tuple[str, str]] = TEMPLATES,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, line, license, dice) for each line that declares a licence.

    ``line`` counts from 1; 0 stands for a text of several lines taken whole.
    A passage in a longer line or over several lines counts for the line where it
    begins, unless one of its lines or the whole text declares the licence.
    Of several templates the most similar one counts, then the first by name.
    Null and empty texts declare nothing; repeated rows repeat their results."""
    known = [(name, text) for name, text in templates]
    table = docs.sparkSession.createDataFrame(known, "license string, text string")
    stored = table.select("license", bigrams(words(F.col("text"))).alias("pairs"),
                          F.size(neighbours(words(F.col("text")))).alias("n")).collect()
    sizes = [len(r["pairs"]) for r in stored]
    ratio = least_dice / (2 - least_dice)
    text = F.col(text_col)
    lines = F.split(text, "\n")
    passages = F.when(F.size(lines) > 1, F.concat(F.array(text), lines)).otherwise(F.concat(F.array(F.lit("")), lines))
    # Repeated pairs count once, so a passage may have more words than its bigrams, not fewer.
    pairs_of = lambda passage: F.transform(F.array(words(passage)), lambda w: F.when(
        F.size(w) > max(1, min(sizes) * ratio), bigrams(w)))[0]
    # What explode() yields is computed once, however many conditions read it.
    rows = docs.select(F.col(id_col).alias("doc_id"), F.posexplode(F.transform(passages, pairs_of)).alias("line", "pairs"))
    rows = rows.where(F.size("pairs").between(min(sizes) * ratio, max(sizes) / ratio))

    def similar(pairs: Column) -> Column:
        n = F.size(pairs)
        scored = F.array(*(
            F.when((n >= len(r["pairs"]) * ratio) & (n * ratio <= len(r["pairs"])),
                   F.struct((F.size(F.array_intersect(pairs, F.lit(r["pairs"]))) * -2.0 / (n + len(r["pairs"]))).alias("minus"),
                            F.lit(r["license"]).alias("license")))
            for r in stored))
        return F.sort_array(F.filter(scored, lambda s: s["minus"] <= -least_dice))

    by_line = rows.select("doc_id", "line", F.explode(F.slice(similar(F.col("pairs")), 1, 1)).alias("best")).select(
        "doc_id", "line", "best.license", (-F.col("best.minus")).alias("dice"))

    every = F.lit(sorted({pair for r in stored for pair in r["pairs"]}))
    literals = F.array(*(F.struct(F.lit(r["license"]).alias("license"), F.lit(r["pairs"]).alias("pairs"),
                                  F.lit(r["n"]).alias("n")) for r in stored))
    # A similar passage has at least this share of the template's pairs.
    within = lambda pairs: F.filter(literals, lambda t: F.size(F.array_intersect(pairs, t["pairs"])) >= F.size(t["pairs"]) * ratio)
    held = _once(words(text), lambda w: F.when(F.size(w) > 1, F.array_intersect(neighbours(w), every)))
    near = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.explode(F.array(_once(held, within))).alias("near"))
    near = near.where(F.size("near") > 0)
    lines = F.split("text", "\n")
    line_of = F.flatten(F.transform(lines, lambda line, k: F.transform(F.filter(words(line), lambda w: w != ""), lambda w: k + 1)))
    declared = F.transform(F.concat(F.array(F.when(F.size(lines) > 1, F.col("text"))), lines), lambda passage: _once(
        _once(words(passage), lambda w: F.when(F.size(w) > 1, bigrams(w))), lambda pairs: F.get(similar(pairs), F.lit(0))["license"]))
    near = near.select("doc_id", F.explode(F.array(F.struct(
        "near", _once(words(F.col("text")), neighbours).alias("pairs"), line_of.alias("line_of"),
        declared.alias("declared")))).alias("of")).select("doc_id", "of.*")
    found = F.flatten(F.transform("near", lambda t: _passages(F.col("pairs"), t, least_dice)))
    first, last = F.col("line_of")[F.col("best.first")], F.col("line_of")[F.col("best.first") - F.col("best.span")]
    told = F.concat(F.slice("declared", 1, 1), F.slice("declared", first + 1, last - first + 1))
    inside = (near.select("doc_id", "line_of", "declared", F.explode(_once(found, lambda p: _apart(p, F.col("line_of")))).alias("best"))
              .where(~F.exists(told, lambda name: F.coalesce(name == F.col("best.license"), F.lit(False))))
              .select("doc_id", first.alias("line"), "best.license", (-F.col("best.minus")).alias("dice")))
    return by_line.unionByName(inside)
