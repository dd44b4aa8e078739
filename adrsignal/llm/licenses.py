"""Licences of files in source trees, from their headers and from licence files.

Whole licence files, the header block of every file and single lines that speak
of licensing are compared with known licence texts, standard headers and short
notices by the cosine of their TF-IDF vectors.  A file's own licence decides; a
file without one takes that of the nearest folder above it that holds a licence file.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adrsignal.session import staged

# Customary notices of common licences, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    ("CC-BY-ND-4.0", "Creative Commons Attribution-NoDerivatives 4.0 International Public License"),
    ("CC-BY-NC-SA-4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International Public License"),
    ("CC-BY-NC-ND-4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International Public License"),
]
# The header that the GNU licences ask for in every source file.
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published by
the Free Software Foundation, either version {1} of the License, or (at your option) any later version. This program is distributed in
the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A
PARTICULAR PURPOSE. See the GNU {0} for more details. You should have received a copy of the GNU {0} along with this program. If not,
see <https://www.gnu.org/licenses/>."""
HEADERS = [
    ("GPL-2.0", GNU_HEADER.format("General Public License", "2")),
    ("GPL-3.0", GNU_HEADER.format("General Public License", "3")),
    ("LGPL-2.1", GNU_HEADER.format("Lesser General Public License", "2.1")),
    ("LGPL-3.0", GNU_HEADER.format("Lesser General Public License", "3")),
    ("AGPL-3.0", GNU_HEADER.format("Affero General Public License", "3")),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
     License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or
     agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF
     ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
     distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
]
# Full licence texts, each named by its SPDX identifier.
TEXTS = [(path.stem, path.read_text("utf-8")) for path in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))]
# The Affero licence is the GPL under another name, with a section on use over a network.
TEXTS.append(("AGPL-3.0", re.sub("(?i)GNU General", "GNU Affero General", dict(TEXTS)["GPL-3.0"]) + """
  Remote Network Interaction. If you modify the Program, your modified version must prominently offer all users interacting with it
  remotely through a computer network an opportunity to receive the Corresponding Source of your version from a network server."""))
TEMPLATES = NOTICES + HEADERS + TEXTS
# Every template holds one of these stems; a passage without them names no licence.
STEMS = "(?i)licen[cs]e|permission|permitted"
# The comments that a file begins with, or else its first paragraph.
HEADER = (r"(?s)\A\s*+(?:(?:(?:/\*.*?\*/|<!--.*?-->|\(\*.*?\*\)|\"{3}.*?\"{3}|'{3}.*?'{3}|(?:#|//|--|;|%|\.\. |(?i:dnl|rem) )[^\n]*+)\s*+)++"
          r"|(?:[^\n]*\S[^\n]*+\n?+)++)")
# A declared licence expression, such as "MIT OR Apache-2.0".
DECLARED = r"SPDX-License-Identifier:[ \t]*(\(*[\w.+-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]+\)*)*)"
TERM = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"
LEAST_COSINE = 0.7
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying)[^/]*$"


def terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0))


def notice_table(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """(notice, license, term, tf) of the given templates: a few thousand rows."""
    rows = [(number, name, text) for number, (name, text) in enumerate(notices)]
    return (spark.createDataFrame(rows, "notice int, license string, text string")
            .select("notice", "license", F.explode(terms(F.col("text"))).alias("term"))
            .groupBy("notice", "license", "term").agg((F.log(F.count("*")) + 1).alias("tf")))


def passages(text: Column, path: Column) -> Column:
    """What may name a file's licence, as (rank, text): the whole text of licence files, the header, and single lines."""
    passage = lambda rank, part: F.struct(F.lit(rank).alias("rank"), part.alias("text"))
    blocks = F.array(passage(1, F.when(path.rlike(LICENCE_FILE), text)), passage(2, F.regexp_extract(text, HEADER, 0)))
    lines = F.transform(F.array_distinct(F.split(text, "\n")), lambda line: passage(3, line))
    return F.filter(F.concat(blocks, lines), lambda part: part["text"].rlike(STEMS))


def own_licences(files: DataFrame, notices: list[tuple[str, str]] = TEMPLATES, least: float = LEAST_COSINE) -> DataFrame:
    """(doc_id, license, similarity) of the files that name a licence.

    A declared SPDX identifier counts first, then the longest kind of passage
    that matches: licence file, header, line.  Within a kind, the most similar
    template counts, ties by name.  Repeated terms count by the logarithm, or
    else common words would make all long texts alike.

    Term weights rest on the number of files that have the term in any line.
    Notice terms that no file has weigh as much as those of one file.
    """
    notice = notice_table(files.sparkSession, notices)
    found = staged(files.where(F.col("text").rlike(STEMS)).select(
        "doc_id", F.regexp_extract("text", DECLARED, 1).alias("declared"), passages(F.col("text"), F.col("path")).alias("passages")), "licence-passages")
    line_terms = (found.select("doc_id", F.posexplode("passages").alias("line", "passage"))
                  .select("doc_id", "line", "passage.rank", F.explode(terms(F.col("passage.text"))).alias("term"))
                  .groupBy("doc_id", "line", "rank", "term").agg((F.log(F.count("*")) + 1).alias("tf")))
    needed = line_terms.select("term").union(notice.select("term")).distinct()
    frequency = files.select(F.explode(F.array_distinct(terms(F.col("text")))).alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    idf = F.log((F.col("files") + 1) / F.coalesce("df", F.lit(1))) + 1
    # The file count is one row.
    weights = staged(needed.join(frequency, "term", "left").crossJoin(F.broadcast(files.agg(F.count("*").alias("files"))))
                     .select("term", idf.alias("idf")), "term-weights")

    line_terms = line_terms.join(weights, "term").withColumn("weight", F.col("tf") * F.col("idf"))
    norms = line_terms.groupBy("doc_id", "line").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    # Its size is that of the templates.
    weighted = notice.join(weights, "term").select("notice", "license", "term", (F.col("tf") * F.col("idf")).alias("notice_weight"))
    notice_norms = weighted.groupBy("notice").agg(F.sqrt(F.sum(F.col("notice_weight") ** 2)).alias("notice_norm"))
    dots = (line_terms.join(F.broadcast(weighted), "term").groupBy("doc_id", "line", "rank", "notice", "license")
            .agg(F.sum(F.col("weight") * F.col("notice_weight")).alias("dot")))
    scored = (dots.join(norms, ["doc_id", "line"]).join(F.broadcast(notice_norms), "notice")
              .withColumn("similarity", F.round(F.col("dot") / F.col("norm") / F.col("notice_norm"), 9))
              .where(F.col("similarity") >= least))
    # "GPL-3.0-or-later" and "GPL-3.0-only" are named like the templates.
    declared = found.where("declared != ''").select(
        "doc_id", F.lit(0).alias("rank"), F.regexp_replace("declared", r"-only\b|-or-later\b|\+", "").alias("license"), F.lit(1.0).alias("similarity"))
    best = (scored.select("doc_id", "rank", "license", "similarity").union(declared).groupBy("doc_id")
            .agg(F.min(F.struct("rank", (-F.col("similarity")).alias("minus"), "license")).alias("best")))
    return best.select("doc_id", F.col("best.license").alias("license"), (-F.col("best.minus")).alias("similarity"))


def folder_of(path: Column) -> Column:
    """The folder part of a path; "" for files at the top."""
    return F.regexp_replace(path, "/?[^/]*$", "")


def folders_above(folder: Column) -> Column:
    """A folder and all folders above it, down to the top ""."""
    parts = F.split(folder, "/")
    return F.when(folder == "", F.array(F.lit(""))).otherwise(
        F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/")))


def file_licences(files: DataFrame, notices: list[tuple[str, str]] = TEMPLATES, least: float = LEAST_COSINE) -> DataFrame:
    """(doc_id, path, license, similarity, origin, folder) of every file.

    ``origin`` is "header" for a notice in the file itself, "folder" for one
    inherited from the licence file of ``folder``, and null without either.
    If a folder has several licence files, the most similar notice counts.
    Files without text can inherit; files without a path can't.
    """
    own = staged(own_licences(files, notices, least), "own-licences")
    placed = staged(files.select("doc_id", "path").join(own, "doc_id", "left")
                    .withColumn("folder", folder_of(F.col("path"))), "file-folders")
    granting = (placed.where(F.col("license").isNotNull() & F.col("path").rlike(LICENCE_FILE)).groupBy("folder")
                .agg(F.min(F.struct((-F.col("similarity")).alias("minus"), "license")).alias("grant"))
                .select(F.col("folder").alias("above"), "grant"))
    # Each folder looks upward once, however many files it has.
    inherited = (placed.where("folder is not null").select("folder").distinct()
                 .withColumn("above", F.explode(folders_above(F.col("folder")))).join(granting, "above")
                 .groupBy("folder").agg(F.max_by(F.struct("above", "grant"), F.length("above")).alias("nearest")))
    grant, has_own = F.col("nearest.grant"), F.col("license").isNotNull()
    return placed.join(inherited, "folder", "left").select(
        "doc_id", "path", F.coalesce("license", grant.license).alias("license"),
        F.coalesce("similarity", -grant.minus).alias("similarity"),
        F.when(has_own, "header").when(grant.isNotNull(), "folder").alias("origin"),
        F.when(~has_own, F.col("nearest.above")).alias("folder"))
