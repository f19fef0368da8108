"""Licence notices and licence texts in documents, by likeness to templates.

Any stretch of a text may be a notice, also one within a line or over several lines.
A stretch like a template holds some of the template's word pairs for certain; texts
with none of these are passed over.  In the others the stretches between shared pairs
are scored; for long templates, those between the ends of runs that stand as the
template has them, so that notices in a row are told apart at their true bounds.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_SCORE = 0.8
#: Templates of so many word pairs are aligned by unedited runs of so many pairs.
LONG_TEMPLATE, RUN_PAIRS = 24, 4

_NO_WARRANTY = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED '
    "WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, "
    "INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR "
    "PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) "
    "ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
_TWO_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation "
    "and/or other materials provided with the distribution. ")
_THIRD_CLAUSE = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software "
    "without specific prior written permission. ")
_VERBATIM = "Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed."


def _gnu(name: str, version: str) -> str:
    return (f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation, "
            f"either version {version} of the License, or (at your option) any later version.")


#: Licence identifiers and the notices and texts they go by; the longest texts by their openings.
TEMPLATES = (
    ("AGPL-3.0-only", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("AGPL-3.0-only", f"GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007 Copyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/> {_VERBATIM}"),
    ("AGPL-3.0-or-later", _gnu("Affero General Public License", "3")),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("BSD-2-Clause", _TWO_CLAUSES + _NO_WARRANTY),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-3-Clause", _TWO_CLAUSES + _THIRD_CLAUSE + _NO_WARRANTY),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-NC-ND-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC0-1.0", "Licensed under CC0 1.0 Universal"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("EPL-2.0", "Licensed under the Eclipse Public License 2.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-2.0-only", f"GNU GENERAL PUBLIC LICENSE Version 2, June 1991 Copyright (C) 1989, 1991 Free Software Foundation, Inc. {_VERBATIM}"),
    ("GPL-2.0-or-later", _gnu("General Public License", "2")),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0-only", f"GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/> {_VERBATIM}"),
    ("GPL-3.0-or-later", _gnu("General Public License", "3")),
    ("ISC", "Licensed under the ISC License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice "
            "and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING "
            "ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY "
            "DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN "
            "CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("LGPL-3.0-only", f"GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/> {_VERBATIM}"),
    ("LGPL-3.0-or-later", _gnu("Lesser General Public License", "3")),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the "
            "Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission "
            "notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR "
            "IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR "
            "COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION "
            "WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("all-rights-reserved", "All rights reserved"),
)


def _words(line: Column) -> Column:
    """The words of a text in lower case: its runs of letters and digits."""
    return F.filter(F.split(F.lower(line), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _pairs(words: Column) -> Column:
    return F.transform(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), lambda w, i: F.concat_ws(" ", w, F.element_at(words, i + 2)))


def _once(column: Column) -> Column:
    """explode() of one value makes it once, where a plain column would be made again for every use."""
    return F.explode(F.array(column))


def license_notices(documents: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, least: float = LEAST_SCORE) -> DataFrame:
    """(doc_id, line_no, license, score) for each licence notice in documents (doc_id, text); line_no is the line it begins on, from 0.

    score is the Dice coefficient of the distinct word pairs of a stretch of text and of
    a template, at least `least`.  Of stretches that overlap, the one of the highest score
    counts, then the longest, then the first licence by name.  Null and empty texts hold
    none; repeated rows give repeated results; other columns are ignored.
    """
    session = documents.sparkSession
    given = session.createDataFrame(list(templates), "license string, notice string").select("license", _pairs(_words(F.col("notice"))).alias("pairs"))
    low, high = least / (2 - least), (2 - least) / least
    known, signs = [], set()
    for license, pairs in given.collect():  # the templates given, no data
        distinct = sorted(set(pairs), key=lambda p: (p not in signs, -len(p), p))
        need = ceil(len(distinct) * low - 1e-9)
        signs.update(distinct[:len(distinct) - need + 1])  # a stretch with none of these lacks too many pairs
        known.append({"license": license, "pairs": distinct, "ordered": pairs, "need": need, "short": max(int(len(pairs) * low), 1), "long": ceil(len(pairs) * high)})
    schema = "array<struct<license string, pairs array<string>, ordered array<string>, need int, short int, long int>>"
    all_known, all_signs = F.from_json(F.lit(json.dumps(known)), schema), F.from_json(F.lit(json.dumps(sorted(signs))), "array<string>")

    flat = F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}]+", " ")
    likely = documents.select("doc_id", "text", _once(flat).alias("flat")).filter(F.exists(all_signs, lambda sign: F.contains(F.col("flat"), sign)))
    lined = F.flatten(F.transform(F.split("text", "\n"), lambda line, i: F.transform(_words(line), lambda w: F.struct(w.alias("word"), i.alias("line")))))
    paired = likely.select("doc_id", _once(lined).alias("words")).select("doc_id", F.col("words.line").alias("lines"), _once(F.col("words.word")).alias("words")).select(
        "doc_id", "lines", _once(_pairs(F.col("words"))).alias("pairs"))
    present = F.filter(all_known, lambda t: F.size(F.array_intersect(t["pairs"], F.col("pairs"))) >= t["need"])
    held = paired.select("doc_id", "lines", "pairs", _once(present).alias("present")).filter(F.size("present") > 0)
    at = lambda t: F.filter(F.transform("pairs", lambda p, i: F.when(F.array_contains(t["pairs"], p), i)), lambda i: i.isNotNull())
    places = F.transform("present", lambda t: F.struct(t.alias("known"), at(t).alias("at")))
    # Where the template would begin for each shared pair to stand at its place: equal for the pairs of an unedited run.
    begins = lambda t: F.sort_array(F.transform(t["at"], lambda i: F.struct(
        (i + 1 - F.array_position(t["known"]["ordered"], F.get("pairs", i))).cast("int").alias("begin"), i.alias("at"))))
    aligned = F.transform("places", lambda t: F.struct(t["known"].alias("known"), t["at"].alias("at"), F.when(F.size(t["known"]["ordered"]) >= LONG_TEMPLATE, begins(t)).alias("runs")))

    def bounds(t: Column) -> Column:
        """Where a long template's unedited runs begin and end in the text, and where the whole template would."""
        runs, length = t["runs"], F.size(t["known"]["ordered"])
        same = lambda k, other: F.coalesce(F.get(runs, k)["begin"] == F.get(runs, other)["begin"], F.lit(False))
        shared = lambda i: F.coalesce(F.array_contains(t["known"]["pairs"], F.get("pairs", i)), F.lit(False))
        edges = lambda ahead, whole: F.array_distinct(F.flatten(F.transform(
            F.filter(F.transform(runs, lambda r, k: F.when(~same(k, k - ahead) & same(k, k + ahead * (RUN_PAIRS - 1)), r)), lambda r: r.isNotNull()),
            lambda r: F.filter(F.array(r["at"], r["begin"] + whole), shared))))
        return F.struct(t["known"].alias("known"), t["at"].alias("at"), edges(1, F.lit(0)).alias("starts"), edges(-1, length - 1).alias("ends"))

    def stretches(t: Column) -> Column:
        """The stretches to score: of a short template all between shared pairs, of a long one those between the bounds of its runs."""
        known, at = t["known"], t["at"]
        fits = lambda start, ends: F.filter(ends, lambda end: (end - start + 1 >= known["short"]) & (end - start < known["long"]))
        near = F.transform(at, lambda start, k: F.struct(start.alias("start"), F.slice(at, k + 1, known["long"]).alias("near")))
        enough = F.filter(near, lambda s: F.size(F.filter(s["near"], lambda end: end - s["start"] < known["long"])) >= known["need"])
        short = F.flatten(F.transform(enough, lambda s: F.transform(fits(s["start"], s["near"]), lambda end: scored(known, s["start"], end))))
        long = F.flatten(F.transform(t["starts"], lambda start: F.transform(fits(start, t["ends"]), lambda end: scored(known, start, end))))
        return F.when(t["starts"].isNull(), short).otherwise(long)

    def scored(known: Column, start: Column, end: Column) -> Column:
        own = F.array_distinct(F.slice(F.col("pairs"), start + 1, end - start + 1))
        score = 2 * F.size(F.array_intersect(own, known["pairs"])) / (F.size(own) + F.size(known["pairs"]))
        return F.struct((-score).alias("distance"), (start - end).alias("shortness"), known["license"].alias("license"), start.alias("start"), end.alias("end"))

    placed = held.select("doc_id", "lines", "pairs", _once(places).alias("places")).select("doc_id", "lines", "pairs", _once(aligned).alias("aligned"))
    found = placed.select("doc_id", "lines", "pairs", _once(F.transform("aligned", bounds)).alias("bounds")).select(
        "doc_id", "lines", _once(F.flatten(F.transform("bounds", stretches))).alias("all"))
    kind = "array<struct<distance double, shortness int, license string, start int, end int>>"
    ranked = F.array_sort(F.filter("all", lambda s: s["distance"] <= -least)).cast(kind)
    # Two stretches overlap if they share a word; a pair's second word is the next pair's first.
    apart = F.aggregate(ranked, F.array().cast(kind), lambda kept, s: F.when(
        F.exists(kept, lambda k: (k["start"] <= s["end"] + 1) & (s["start"] <= k["end"] + 1)), kept).otherwise(F.concat(kept, F.array(s))))
    return found.select("doc_id", "lines", F.explode(apart).alias("best")).select(
        "doc_id", F.element_at("lines", F.col("best.start") + 1).alias("line_no"), F.col("best.license").alias("license"), (-F.col("best.distance")).alias("score"))
