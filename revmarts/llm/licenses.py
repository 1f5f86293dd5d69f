"""Licence detection by canonical digest (native).

A text is reduced to a canonical form: copyright statements dropped, case folded,
everything but letters and digits removed, equivalent spellings made alike.
The digest of the entire form is looked up among the digests of known licence
texts by a hash join. Short permissive licences are known whatever their heading
and the names in them; long ones by stored digests of their usual editions. Each line is looked up the same way, since documents
often carry a one-line licence notice.

Null and empty texts match nothing. Repeated rows are each reported.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revmarts.llm.expressions import let
from revmarts.llm.license_digests import DIGESTS

#: Spellings that licence texts use for the same word, after reduction to letters and digits.
EQUIVALENTS = (("licence", "license"), ("copyrightowner", "copyrightholder"), ("noncommercially", "noncommercial"), ("https", "http"))

#: Control characters, blanks and punctuation; letters of every script stay.
NOT_IN_WORDS = r"[\x00-/:-@\[-`{-\u00A9\u00AB-\u00B4\u00B6-\u00B9\u00BB-\u00BF\u2000-\u206F]++"

#: The same without the line feed, to reduce all lines of a text at once.
NOT_IN_LINES = NOT_IN_WORDS.replace(r"\x00-/", r"\x00-\x09\x0B-/")

#: A line that states who holds the copyright: a sign, year, placeholder or name follows. Other lines that begin with
#: "copyright" or "(c)" are licence text that was wrapped there, or an item of a list.
COPYRIGHT_LINE = (
    r"^[^\p{L}\p{N}©(]*(?:©"
    r"|(?i:copyright)[\s:,]*(?:(?i:\(c\))|©|[0-9]{2}|[\[<{])"
    r"|(?i:\(c\)\s*(?:copyright|©|[0-9]{4}|[\[<{]))"
    r"|(?i:\(c\))\s*\p{Lu}[^\n]{0,80}[0-9]{4}[^\p{L}\p{N}]*$"
    r"|C(?:opyright|OPYRIGHT):?\s+(?:(?i:by)\s+)?(?!(?i:holder|owner|notice|licen|law|treat|(?:act|and|or|in|is|to|of|for)\b))\p{L})"
)

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT,
STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF
ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_PERMISSIVE_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

#: Headings that may stand before a permissive licence's terms, in canonical form.
HEADINGS = (
    r"^(?:allrightsreserved|(?:thissoftwareis|thisprojectisfreesoftware|thisis)?(?:released|licensed)?(?:under)?(?:the)?"
    r"(?:mit|x11|expat|isc|0bsd|(?:new|modified|revised|simplified|freebsd|[023]clause|zeroclause|bsd)+)+(?:style)?(?:license)?)*+"
)
PERMISSIVE = HEADINGS + "(?=permissionisherebygranted|permissiontousecopy|redistributionanduseinsource)"

#: Places where copies of one permissive licence differ: list numbers, and the names of holders and authors.
FREE_PLACES = (
    (PERMISSIVE, ""),
    ("[1-3](redistributions|neither)", "$1"),
    ("modifyandordistribute", "modifyanddistribute"),
    ("neitherthenames?of.{1,200}?northenamesof(?:its|the|any|other)*contributors", "neithernamenorcontributors"),
    ("softwareisprovidedby.{1,200}?asis", "softwareisprovidedasis"),
    ("asisand.{1,200}?disclaims?all", "asisanddisclaimsall"),
    ("innoeventshall.{1,200}?beliable", "innoeventbeliable"),
)

#: Public licence texts and the usual one-line notices, by SPDX identifier.
KNOWN_TEXTS = (
    ("MIT", """MIT License
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,
modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", "ISC License\nPermission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies.\n" + _PERMISSIVE_DISCLAIMER),
    ("0BSD", "Zero-Clause BSD\nPermission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
             "hereby granted.\n" + _PERMISSIVE_DISCLAIMER),
    ("BSD-2-Clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    ("BSD-3-Clause", _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("all-rights-reserved", "All rights reserved."),
)


def canonical(text: Column, dropped: str = NOT_IN_WORDS) -> Column:
    """Letters and digits of a text in lower case, with equivalent spellings made alike."""
    form = F.regexp_replace(F.lower(text), dropped, "")
    for spelling, usual in EQUIVALENTS:
        form = F.replace(form, F.lit(spelling), F.lit(usual))
    return form


def without_copyright_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: ~line.rlike(COPYRIGHT_LINE))
    marked = let(F.lower(text), lambda low: F.contains(low, F.lit("copyright")) | F.contains(low, F.lit("(c)")) | F.contains(low, F.lit("©")))
    return F.when(marked, F.array_join(lines, "\n")).otherwise(text)


def _canonical_length(notice: str) -> int:
    form = re.sub(NOT_IN_WORDS, "", notice.lower())
    for spelling, usual in EQUIVALENTS:
        form = form.replace(spelling, usual)
    return len(form)


def text_digest(text: Column) -> Column:
    """Digest of an entire text without copyright statements and, for permissive licences, without headings and names."""

    def terms(form: Column) -> Column:
        same = form
        for place, usual in FREE_PLACES:
            same = F.regexp_replace(same, place, usual)
        return F.when(form.rlike(PERMISSIVE), same).otherwise(form)

    return let(let(canonical(without_copyright_lines(text)), terms), lambda form: F.when(form != "", F.sha2(form, 256)))


def known_digests(spark: SparkSession, known=KNOWN_TEXTS) -> DataFrame:
    """(license_id, digest) of the given texts and of the stored digests: as many rows as both list."""
    rows = F.array(*[F.struct(F.lit(k).alias("license_id"), F.lit(v).alias("body")) for k, v in known])
    texts = spark.range(1).select(F.explode(rows).alias("r")).select("r.license_id", text_digest(F.col("r.body")).alias("digest"))
    stored = F.array(*[F.struct(F.lit(k).alias("license_id"), F.lit(v).alias("digest")) for k, v in DIGESTS])
    return texts.unionByName(spark.range(1).select(F.inline(stored))).distinct()


def find_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", known=KNOWN_TEXTS) -> DataFrame:
    """One row per document and licence found: where ('text' or 'line') and how many times."""
    body = docs[text]
    # Only forms as long as a known notice's can have its digest, however much punctuation stands around them.
    sizes = {_canonical_length(v) for _, v in known if "\n" not in v} - {0}
    lines = F.filter(F.split(canonical(body, NOT_IN_LINES), "\n"), lambda line: F.length(line).isin(sizes))
    units = docs.select(
        docs[doc_id].alias("doc_id"),
        F.explode(
            F.concat(
                F.array(F.struct(F.lit("text").alias("scope"), text_digest(body).alias("digest"))),
                F.transform(lines, lambda line: F.struct(F.lit("line").alias("scope"), F.sha2(line, 256).alias("digest"))),
            )
        ).alias("unit"),
    ).select("doc_id", "unit.scope", "unit.digest")
    known_rows = F.broadcast(known_digests(docs.sparkSession, known))
    return units.join(known_rows, "digest").groupBy("doc_id", "license_id", "scope").agg(F.count("*").alias("n_matches"))
