"""Licences of files, from their headers and from licence files in the folders above them.

Header blocks, their paragraphs and lines, and whole licence files are compared
to licence texts, customary headers and single sentences by the cosine of their
TF-IDF vectors. A licence file speaks for its folder and all folders below it,
until a nearer one does. Only passages that speak of a licence are taken apart
and joined; other texts are read once and never shuffled.
"""

from __future__ import annotations

from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwatch.llm.common import ascii_lower, broadcast_up_to, let, split_words, stored

#: Customary header lines and opening sentences of common licences.
SENTENCES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This program is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "This program is licensed under the GNU Affero General Public License, version 3"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License, CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0"),
    ("proprietary", "All rights reserved"),
    ("MIT", "This source code is licensed under the MIT license found in the LICENSE file in the root directory of this source tree"),
]
#: Titles of licence files, for those that hold little more.
TITLES = [
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("MIT", "MIT License"),
    ("MIT", "The MIT License (MIT)"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
]
_GNU_TERMS = (
    "This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}General Public License "
    "as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
)
_GNU_WARRANTY = (
    " This {what} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind}General Public License for more details. You should have "
    "received a copy of the GNU {kind}General Public License along with this {what}. If not, see <https://www.gnu.org/licenses/>."
)
_GNU = [
    ("GPL-3.0", "program", "", "3"), ("GPL-2.0", "program", "", "2"), ("AGPL-3.0", "program", "Affero ", "3"),
    ("LGPL-3.0", "library", "Lesser ", "3"), ("LGPL-2.1", "library", "Lesser ", "2.1"),
]
#: Standard source headers; those of the GNU licences also without their later paragraphs.
HEADERS = [
    *((name, text.format(what=what, kind=kind, version=version)) for name, what, kind, version in _GNU for text in (_GNU_TERMS, _GNU_TERMS + _GNU_WARRANTY)),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
     "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
     'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or '
     "implied. See the License for the specific language governing permissions and limitations under the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with "
     "this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
]
#: Identifiers that follow `SPDX-License-Identifier:`, by licence.
SPDX = {
    **{name: [name] for name in ("Apache-2.0", "MIT", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0", "CC0-1.0")},
    **{name: [name, f"{name}-only", f"{name}-or-later"] for name in ("GPL-3.0", "GPL-2.0", "LGPL-3.0", "LGPL-2.1", "AGPL-3.0")},
}


def _full_texts() -> list[tuple[str, str]]:
    """The licence texts beside this module."""
    texts = {p.name.removesuffix(".txt"): p.read_text("utf-8") for p in package_files(__package__).joinpath("license_texts").iterdir()}
    # the Affero licence differs by its name and a few paragraphs
    plain, affero = "GNU General Public License", "GNU Affero General Public License"
    texts["AGPL-3.0"] = texts["GPL-3.0"].replace(plain, affero).replace(plain.upper(), affero.upper())
    return sorted(texts.items())


TEMPLATES = [*SENTENCES, *TITLES, *HEADERS, *((name, f"SPDX-License-Identifier: {i}") for name, ids in SPDX.items() for i in ids), *_full_texts()]
#: From this cosine on, a passage counts as the template's text.
SURE = 0.7
#: A passage is compared only if it holds one of these.
SIGNS = ("licen", "copyright", "rights reserved", "hereby granted", "redistribution and use", "public domain", "spdx")
#: Names of files that speak for their folder, whatever their ending.
LICENSE_FILES = r"(?i)^(licen[cs]e|copying|unlicense)(\..*)?$"
SEPARATORS = r"[^a-z0-9.\-]+"
#: Where a comment ends: at a closing mark, or at a line whose mark the next line lacks.
COMMENT_END = r"""(?m)\*/|-->|["']{3}|^[ \t]*(#|//|--|;|%)[^\n]*\n(?![ \t]*\1)"""
#: Parts into which rows with the same key are split when they are joined with what holds for that key.
SHARES = 32
#: Comment marks and bullets before the first word of a line.
MARKS = r"(?m)^[^\p{L}\p{N}\n]+"


def _terms(text: Column) -> Column:
    """Lower-case words without the full stop that ends a sentence."""
    return F.transform(split_words(ascii_lower(text), SEPARATORS), lambda w: F.rtrim(w, F.lit(".")))


def match_lines(lines: DataFrame, spark: SparkSession, templates: list[tuple[str, str]], min_cosine: float) -> DataFrame:
    """The best match of each id over its passages, rows of ``id, line_no, line``: ``id, license, similarity``.

    Each passage stands for its most similar template. Of an id's passages that
    are surely a template's text, the longest counts, so that a licence goes
    before a sentence that it shares with others. Passages of several lines count
    only if they are sure, as long texts are always a little alike.
    """
    known = spark.createDataFrame(
        [(i, name, text) for i, (name, text) in enumerate(templates)], "template int, license string, pattern string"
    )
    terms = known.select("template", "license", F.explode_outer(_terms(F.col("pattern"))).alias("term"))
    counted = terms.where("term != ''").groupBy("template", "license", "term").agg(F.count("*").alias("tf"))
    idf = counted.groupBy("term").agg((F.log(F.lit(float(len(templates))) / F.count("*")) + 1).alias("idf"))
    weighted = counted.join(idf, "term").withColumn("w", F.col("tf") * F.col("idf"))
    norms = weighted.groupBy("template").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    vectors = stored(weighted.join(norms, "template").select("template", "license", "term", "idf", "norm", (F.col("w") / F.col("norm")).alias("share")), "license-terms")

    # a term that no template has weighs as much as the rarest one
    unseen = F.log(F.lit(float(len(templates)))) + 1
    words = lines.select("id", "line_no", F.contains("line", F.lit("\n")).alias("wrapped"), F.explode_outer(_terms(F.col("line"))).alias("term")).where("term != ''")
    tf = words.groupBy("id", "line_no", "wrapped", "term").agg(F.count("*").alias("n"))
    by_term = vectors.groupBy("term").agg(F.first("idf").alias("idf"), F.collect_list(F.struct("template", "license", "norm", "share")).alias("uses"))
    met = tf.join(broadcast_up_to(by_term, 10_000), "term", "left")
    weight = F.col("n") * F.coalesce("idf", unseen)
    per_line = met.groupBy("id", "line_no", "wrapped").agg(
        F.sqrt(F.sum(weight * weight)).alias("norm"),
        F.flatten(F.collect_list(F.transform("uses", lambda u: F.struct(u["template"].alias("template"), u["license"].alias("license"), u["norm"].alias("length"), (u["share"] * weight).alias("part"))))).alias("parts"),
    )
    totals = per_line.select("id", "line_no", "wrapped", "norm", F.explode_outer("parts").alias("p")).groupBy(
        "id", "line_no", "wrapped", "norm", "p.template", "p.license", "p.length"
    ).agg((F.sum("p.part") / F.col("norm")).alias("similarity"))
    enough = F.when(F.col("wrapped"), F.greatest(F.lit(min_cosine), F.lit(SURE))).otherwise(min_cosine)
    # what a passage has beyond its template doesn't make it longer
    length = F.round(F.least("norm", "length"), 3)
    nearest = totals.where(F.col("similarity") >= enough).groupBy("id", "line_no").agg(F.max(F.struct("similarity", "license", length.alias("length"))).alias("m"))
    length = F.when(F.col("m.similarity") >= SURE, F.col("m.length")).otherwise(0.0)
    best = F.max(F.struct(length.alias("length"), "m.similarity", "m.license"))
    return nearest.groupBy("id").agg(best.alias("best")).select("id", "best.license", "best.similarity")


def signed(passage: Column) -> Column:
    """Whether a passage speaks of a licence."""
    low = F.lower(passage)
    found = F.lit(False)
    for s in SIGNS:
        found = found | F.contains(low, F.lit(s))
    return found


def passages(text: Column, speaks: Column) -> Column:
    """What of a text is compared: signed lines and paragraphs, blocks of signed paragraphs, and all of it if it ``speaks`` for a folder."""

    def cut(plain: Column) -> Column:
        paragraphs = F.split(plain, "\n\n+")
        blocks = F.split(F.array_join(F.transform(paragraphs, lambda p: F.when(signed(p), p).otherwise("\0")), "\n"), "\0")
        whole = F.when(speaks, F.array(plain)).otherwise(F.array().cast("array<string>"))
        every = F.concat(F.split(plain, "\n"), paragraphs, F.transform(blocks, lambda b: F.btrim(b, F.lit("\n"))), whole)
        return F.array_distinct(F.filter(every, signed))

    return let(F.regexp_replace(F.regexp_replace(text, COMMENT_END, "$0\n\n"), MARKS, ""), cut)


def join_shared(rows: DataFrame, facts: DataFrame, key: str, spread_by: str, how: str = "inner") -> DataFrame:
    """``rows`` with the ``facts`` of their ``key``, of which there is one row at most.

    Most rows may have the same key, and there may be as many keys as rows. So the
    rows of a key are split by ``spread_by``, and its fact is repeated only for the
    parts that hold rows. Neither side is ever sent to all executors.
    """
    split = rows.withColumn("share", F.pmod(F.xxhash64(spread_by), F.lit(SHARES)))
    repeated = split.select(key, "share").distinct().join(facts.hint("merge"), key)
    return split.join(repeated.hint("merge"), [key, "share"], how).drop("share")


def find_licenses(
    files: DataFrame,
    file_id: str = "doc_id",
    path: str = "path",
    text: str = "text",
    templates: list[tuple[str, str]] = TEMPLATES,
    min_cosine: float = SURE,
) -> DataFrame:
    """One row per file id: ``file_id, license, similarity, origin``.

    ``origin`` is ``header`` if a passage of the file itself matches a template,
    ``folder`` if the file takes the licence of the nearest licence file in its
    folder or above, else ``none`` with a null licence. Of several matches the
    longest passage counts, then the most similar. Paths are separated
    by ``/``; files with a null path inherit nothing. Null texts have no header.
    Rows with the same id are one file.
    """
    spark = files.sparkSession
    named = files.select(F.col(file_id).alias("id"), F.col(path).alias("path"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    folder = F.regexp_replace(F.concat(F.lit("/"), F.ltrim("path", F.lit("/"))), "/[^/]*$", "")
    name = F.substring_index("path", "/", -1)

    # whole texts without a sign are skipped before they are taken apart
    speaks = F.coalesce(name.rlike(LICENSE_FILES), F.lit(False))
    lines = F.when(signed(F.col("text")), passages(F.col("text"), speaks)).otherwise(F.array().cast("array<string>"))
    scanned = stored(named.select("id", folder.alias("folder"), speaks.alias("speaks"), lines.alias("lines")), "license-lines")
    own = stored(
        match_lines(scanned.select("id", F.posexplode_outer("lines").alias("line_no", "line")).where("line is not null"), spark, templates, min_cosine),
        "license-headers",
    )

    spoken = scanned.where("speaks").select("id", "folder").join(own.hint("merge"), "id").groupBy("folder").agg(F.max(F.struct("similarity", "license")).alias("best"))
    rules = stored(spoken.select(F.col("folder").alias("above"), "best.license", "best.similarity"), "license-folders")
    folders = scanned.select("folder").where("folder is not null").distinct()
    depth = F.size(F.split("folder", "/"))
    upwards = F.transform(F.sequence(F.lit(1), depth), lambda n: F.struct(F.array_join(F.slice(F.split("folder", "/"), F.lit(1), n), "/").alias("above"), n.alias("depth")))
    climbed = join_shared(folders.select("folder", F.explode_outer(upwards).alias("up")).select("folder", "up.above", "up.depth"), rules, "above", "folder")
    nearest = climbed.groupBy("folder").agg(F.max(F.struct("depth", "similarity", "license")).alias("rule")).select(
        "folder", F.col("rule.license").alias("folder_license"), F.col("rule.similarity").alias("folder_similarity")
    )
    places = scanned.groupBy("id").agg(F.max("folder").alias("folder"))
    placed = join_shared(places, stored(nearest, "license-inherited"), "folder", "id", "left")
    joined = placed.join(own.hint("merge"), placed["id"].eqNullSafe(own["id"]), "left").drop(own["id"])
    origin = F.when(F.col("license").isNotNull(), "header").when(F.col("folder_license").isNotNull(), "folder").otherwise("none")
    return joined.select(
        F.col("id").alias("file_id"), F.coalesce("license", "folder_license").alias("license"),
        F.coalesce("similarity", "folder_similarity").alias("similarity"), origin.alias("origin"),
    )
