"""Licences of files, from their own notices and from the directories above them.

Whole texts, paragraphs, comment blocks and lines that mention a licence are compared
with full licence texts, their standard headers and short notices by the cosine of
their sparse TF-IDF vectors. A file takes the licence of its best passage. Files without
one inherit from the nearest directory above them that has a licence file. Everything
runs in DataFrame functions.
"""

from __future__ import annotations

from importlib.resources import files as package_files

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.tables import written

_GNU_HEADER = (
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {0}General Public "
    "License as published by the Free Software Foundation; either version {1} of the License, or (at your option) any later "
    "version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
    "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0}General Public License for more "
    "details. You should have received a copy of the GNU {0}General Public License along with this program.")


def _gnu(kind: str, version: str, date: str) -> list[str]:
    """Notices, title and header of a GNU licence; the header also without its disclaimer."""
    header = _GNU_HEADER.format(kind, version)
    return [f"This work is licensed under the GNU {kind}General Public License, version {version}",
            f"Released under the GNU {kind}General Public License version {version}",
            f"GNU {kind}General Public License Version {version}, {date}", header, header[:header.index(" This program is dist")]]


# Short notices and standard headers by SPDX identifier. Full texts, where there are any, lie in licence_texts.
TEMPLATES = {
    "MIT": ["Released under the MIT License"],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
        "applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
        "governing permissions and limitations under the License."],
    "GPL-1.0": _gnu("", "1", "February 1989"),
    "GPL-2.0": _gnu("", "2", "June 1991"),
    "GPL-3.0": _gnu("", "3", "29 June 2007"),
    "LGPL-2.0": _gnu("Library ", "2", "June 1991"),
    "LGPL-2.1": _gnu("Lesser ", "2.1", "February 1999"),
    "LGPL-3.0": _gnu("Lesser ", "3", "29 June 2007"),
    "AGPL-3.0": _gnu("Affero ", "3", "19 November 2007"),
    "MPL-1.1": ["Subject to the Mozilla Public License Version 1.1"],
    "MPL-2.0": [
        "Subject to the terms of the Mozilla Public License, version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."],
    "BSD-2-Clause": ["Use of this source code is governed by a BSD-style license, 2-clause"],
    "BSD-3-Clause": [
        "Use of this source code is governed by a BSD-style license, 3-clause",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."],
    "ISC": ["Released under the ISC License"],
    "NCSA": ["Released under the University of Illinois/NCSA Open Source License"],
    "Artistic-1.0": ["Released under the Artistic License"],
    "Unicode-3.0": ["Released under the Unicode License V3"],
    "OFL-1.1": ["This Font Software is licensed under the SIL Open Font License, Version 1.1"],
    "GFDL-1.3": ["Licensed under the GNU Free Documentation License, Version 1.3"],
    "CC0-1.0": ["Released under CC0 1.0 Universal, Creative Commons public domain dedication"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0, Creative Commons Attribution"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0, Creative Commons Attribution ShareAlike"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0, Creative Commons Attribution NonCommercial"],
}
# What tells a licence from its sisters; a passage without that term does not name it.
NEEDED = {"GPL-1.0": "1", "GPL-2.0": "2", "GPL-3.0": "3", "LGPL-2.0": "library", "LGPL-2.1": "2", "LGPL-3.0": "3",
          "AGPL-3.0": "affero", "MPL-1.1": "1", "MPL-2.0": "2"}
MENTION = r"(?i)licen[cs]e|\b[al]?gpl|copyright|creative commons|public domain|spdx|redistribution|permission (is|to)\b"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)(\.[a-z]+)?$"


# Short names of licences and versions, and what they stand for, in lower case.
SHORT_NAMES = {
    r"\b([al]?gpl|mpl)[- ]?v?\.? ?(?=\d)": "$1 version ", r"\bv\.? ?(?=\d)": "version ", r"\bagpl\b": "gnu affero general public license",
    r"\blgpl\b": "gnu lesser general public license", r"\bgpl\b": "gnu general public license", r"\bmpl\b": "mozilla public license"}
# "Not licensed under ..." names a licence that does not hold.
DENIED = r"(?i)\bnot\s+(?:\w+\s+){0,2}(?:licen[cs]ed|released|available|distributed)\s+under\b[^.\r\n]*"
# An SPDX expression of several licences, such as Apache-2.0 OR MIT.
EXPRESSION = r"SPDX-License-Identifier:[ \t]*(\(*[\w.+-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]+\)*)+)"


def _terms(text):
    """Lower-case words and numbers, short names written out; a version's trailing .0 is no part of it."""
    plain = F.lower(text)
    for short, name in SHORT_NAMES.items():
        plain = F.regexp_replace(plain, short, name)
    plain = F.regexp_replace(plain, r"(\d)\.0\b", "$1")
    return F.filter(F.split(plain, r"[^\p{L}\p{N}]+"), lambda term: term != "")


def _counts(rows: DataFrame, *key: str) -> DataFrame:
    """Terms of rows (key, text) and how often each occurs: key, term, n."""
    return rows.select(*key, F.explode(_terms("text")).alias("term")).groupBy(*key, "term").agg(F.count("*").alias("n"))


def _known_terms(files: DataFrame) -> DataFrame:
    """Every term of the templates with its weight and its ``parts``: its value in each template's vector of length 1.

    Terms weigh by the number of licences that hold them.
    """
    texts = package_files("shelfspark.llm") / "licence_texts"
    full = {licence: texts / f"{licence}.txt" for licence in TEMPLATES}
    every = [(licence, text) for licence, short in TEMPLATES.items() for text in (
        *short, f"SPDX-License-Identifier: {licence}", *([full[licence].read_text("utf-8")] if full[licence].is_file() else []))]
    rows = F.array(*(F.struct(F.lit(place).alias("template"), F.lit(licence).alias("licence"),
                              F.lit(NEEDED.get(licence)).cast("string").alias("needed"), F.lit(text).alias("text"))
                     for place, (licence, text) in enumerate(every)))
    counts = written(_counts(files.sparkSession.range(1).select(F.inline(rows)), "template", "licence", "needed"))
    weights = counts.groupBy("term").agg(F.log((1.0 + len(TEMPLATES)) / F.count_distinct("licence")).alias("weight"))
    values = counts.join(weights, "term").withColumn("value", F.col("n") * F.col("weight"))
    lengths = values.groupBy("template").agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("length"))
    part = F.struct("template", "licence", "needed", (F.col("value") / F.col("length")).alias("value"))
    return written(values.join(lengths, "template").groupBy("term", "weight").agg(F.collect_list(part).alias("parts")))


def notices(passages: DataFrame, least: float) -> DataFrame:
    """(key, licence, score) of every row of ``passages`` (key, text) that is at least ``least`` like a template.

    Keys are distinct. Of equally close templates the first by name wins.
    """
    terms = _counts(passages, "key").join(F.broadcast(_known_terms(passages)), "term", "left")
    terms = terms.withColumn("value", F.col("n") * F.coalesce("weight", F.lit(1.0)))
    # Besides the products with every template, a passage gets its squared length and the needed terms in it.
    def part(template, licence, needed, value):
        return F.struct(template.cast("int").alias("template"), licence.cast("string").alias("licence"),
                        needed.cast("string").alias("needed"), value.alias("value"))

    none, value = F.lit(None), F.col("value")
    products = F.transform("parts", lambda x: part(x.template, x.licence, x.needed, x.value * value))
    length = F.array(part(none, none, none, value * value))
    needed = F.when(F.col("term").isin(*set(NEEDED.values())), F.array(part(none, none, F.col("term"), F.lit(0.0))))
    empty = F.slice(length, 1, 0)
    sums = terms.select("key", F.inline(F.concat(F.coalesce(products, empty), length, F.coalesce(needed, empty))))
    sums = sums.groupBy("key", "template", "licence", "needed").agg(F.sum("value").alias("value"))
    found = sums.groupBy("key").agg(
        F.max(F.when(F.col("licence").isNull() & F.col("needed").isNull(), F.sqrt("value"))).alias("length"),
        F.collect_set(F.when(F.col("licence").isNull(), F.col("needed"))).alias("terms"),
        F.collect_list(F.when(F.col("licence").isNotNull(), F.struct("licence", "needed", "value"))).alias("found"))
    fits = F.filter("found", lambda x: x.needed.isNull() | F.array_contains("terms", x.needed))
    best = F.array_min(F.transform(fits, lambda x: F.struct((-F.round(x.value / F.col("length"), 9)).alias("rank"), x.licence.alias("licence"))))
    return found.select("key", best.alias("best")).where(-F.col("best.rank") >= least).select(
        "key", F.col("best.licence").alias("licence"), (-F.col("best.rank")).alias("score"))


def _passages(text):
    """Whole text, leading comment, paragraphs, comment blocks, neighbouring lines and lines, as far as they mention a licence."""
    lines = F.split(text, r"\R")
    leading = F.regexp_extract(text, r"(?s)\A\s*+(/\*.*?\*/|<!--.*?-->|\"{3}.*?\"{3})", 1)
    # Comment lines join the line before them.
    comments = F.regexp_replace(text, r"\R[ \t]*+(?:[#*;%]++|//++|--++)(?!/)", " ")
    every = F.concat(F.array(text, leading), F.split(text, r"\R[ \t]*+\R"), F.split(comments, r"\R"), lines,
                     F.zip_with(lines, F.slice(lines, 2, 2**31 - 1), lambda a, b: F.concat_ws(" ", a, b)))
    found = F.array_distinct(F.filter(every, lambda passage: passage.rlike(MENTION)))
    return F.when(text.rlike(MENTION), found).otherwise(F.array().cast("array<string>"))


def scan_licences(files: DataFrame, least: float = 0.6, id_column: str = "file_id", path_column: str = "path",
                  text_column: str = "text") -> DataFrame:
    """One row per file: file_id, path, licence, score and origin.

    ``origin`` is ``notice`` for a licence found in the file, ``directory`` for one
    inherited from the nearest licence file above it, and null without either; then the
    licence is null too. Paths are split at slashes. Null and empty texts have no
    notice, null paths inherit nothing. Of several licence files in a directory the
    closest to a template counts, then the first by name. An SPDX expression of several
    licences is reported as it stands. Licences that a file says it is not under do not
    count. Repeated rows give repeated results; other columns are ignored.
    """
    rows = files.select(F.col(id_column).alias("file_id"), F.col(path_column).alias("path"), F.col(text_column).alias("text"))
    text = F.when(F.col("text").rlike(DENIED), F.regexp_replace("text", DENIED, " ")).otherwise(F.col("text"))
    rows = written(rows.select("file_id", "path", F.regexp_extract("text", EXPRESSION, 1).alias("expression"), _passages(text).alias("passages")))
    passages = rows.select(F.explode("passages").alias("text")).select(F.md5("text").alias("key"), "text")
    found = written(notices(passages.groupBy("key").agg(F.first("text").alias("text")), least))
    own = rows.select("file_id", "path", F.explode("passages").alias("text")).withColumn("key", F.md5("text")).drop("text").join(found, "key")
    own = own.select("file_id", "path", (-F.col("score")).alias("rank"), F.lit(1).alias("place"), "licence").unionByName(
        rows.filter("expression <> ''").select("file_id", "path", F.lit(-1.0).alias("rank"), F.lit(0).alias("place"), F.col("expression").alias("licence")))
    own = written(own.groupBy("file_id", "path").agg(F.min(F.struct("rank", "place", "licence")).alias("best")).select(
        F.col("file_id").alias("_id"), F.col("path").alias("_path"), F.col("best.licence").alias("licence"), (-F.col("best.rank")).alias("score")))

    parent = F.regexp_replace("_path", r"/?[^/]*$", "")
    above = own.where(F.col("_path").rlike(LICENCE_FILE)).groupBy(parent.alias("directory")).agg(
        F.min(F.struct((-F.col("score")).alias("rank"), "licence")).alias("best"))
    # Every directory looks up its ancestors once; its files take the deepest that has a licence.
    directory = F.regexp_replace("path", r"/?[^/]*$", "")
    parts = F.split("folder", "/")
    ancestors = rows.where("path is not null").select(directory.alias("folder")).distinct().select("folder", F.explode(F.transform(
        F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))).alias("directory"))
    inherited = ancestors.join(above, "directory").groupBy("folder").agg(
        F.max(F.struct(F.length("directory"), F.col("best.licence"), F.col("best.rank"))).alias("nearest"))
    inherited = written(inherited.select("folder", F.col("nearest.licence").alias("above"), (-F.col("nearest.rank")).alias("above_score")))

    joined = rows.select("file_id", "path", directory.alias("folder")).join(
        own, F.col("file_id").eqNullSafe(F.col("_id")) & F.col("path").eqNullSafe(F.col("_path")), "left").join(inherited, "folder", "left")
    origin = F.when(F.col("licence").isNotNull(), "notice").when(F.col("above").isNotNull(), "directory")
    return joined.select("file_id", "path", F.coalesce("licence", "above").alias("licence"),
                         F.coalesce("score", "above_score").alias("score"), origin.alias("origin"))
