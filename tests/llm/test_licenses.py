"""Licence scans: cosines worked out by hand, and inheritance along folders. All files are made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from heatwatch.llm.licenses import TEMPLATES, find_licenses

GPL = "This work is licensed under the GNU General Public License, version 3."


def cosine(line: str) -> tuple[float, str]:
    terms = lambda t: Counter(w.rstrip(".") for w in re.split(r"[^a-z0-9.\-]+", t.lower()) if w.rstrip("."))
    patterns = [(name, terms(t)) for name, t in TEMPLATES]
    df = Counter(w for _, t in patterns for w in t)
    idf = lambda w: math.log(len(TEMPLATES) / df[w] if w in df else len(TEMPLATES)) + 1
    vector = lambda t: {w: n * idf(w) for w, n in t.items()}
    norm = lambda v: math.sqrt(sum(x * x for x in v.values()))
    line = vector(terms(line))
    return max((sum(line.get(w, 0) * x for w, x in v.items()) / norm(line) / norm(v), name) for name, v in ((n, vector(t)) for n, t in patterns))


def scan(spark, rows, **options):
    files = spark.createDataFrame(rows, "doc_id bigint, path string, text string")
    return {r["file_id"]: (r["license"], r["origin"], r["similarity"]) for r in find_licenses(files, **options).collect()}


def test_similarity_is_the_cosine_of_tfidf_vectors(spark):
    lines = [GPL, "# licensed under the Apache License version 2.0 (see notice)", "All rights reserved.", "Copyright 2020 by someone else entirely", "license"]
    got = scan(spark, [(i, f"src/{i}.c", f"int a;\n{t}\n\nint b;") for i, t in enumerate(lines)], min_cosine=0.0001)
    for i, t in enumerate(lines):
        want, name = cosine(t)
        if want > 0.0001:
            assert got[i][2] == pytest.approx(want)
            assert got[i][0] == name or want == pytest.approx(got[i][2])
        else:
            assert got[i] == (None, "none", None)


def test_nearest_folder_with_a_licence_file_counts(spark):
    rows = [
        (1, "LICENSE", GPL), (2, "a.c", "int a;"), (3, "lib/x/deep/b.c", "int b;"), (4, "lib/LICENSE.txt", "Released under the MIT License."),
        (5, "lib/x/own.c", "// Licensed under CC BY-NC 4.0."), (6, "/docs/readme", ""), (7, None, "text"), (8, "docs/x", None),
        (9, "library/c.c", "int c;"), (10, "lib/x/COPYING", "no such thing"), (8, "docs/x", None), (11, None, "All rights reserved."),
    ]
    got = {k: v[:2] for k, v in scan(spark, rows).items()}
    gpl, mit = ("GPL-3.0", "folder"), ("MIT", "folder")
    assert got == {
        1: ("GPL-3.0", "header"), 2: gpl, 3: mit, 4: ("MIT", "header"), 5: ("CC-BY-NC-4.0", "header"), 6: gpl, 7: (None, "none"), 8: gpl,
        9: gpl, 10: mit, 11: ("proprietary", "header"),
    }


def test_no_files_and_clashing_columns(spark):
    files = spark.createDataFrame([(1, "a", GPL, "x", "y")], "doc_id bigint, path string, text string, license string, folder string")
    assert find_licenses(files).first()["license"] == "GPL-3.0"
    assert find_licenses(files.limit(0)).count() == 0


HEADER = """/* area.c - areas of shapes
 * Copyright (C) 2020 A. Person
 *
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU General Public License for more details.
 */
#include <math.h>
double area(double r) { return M_PI * r * r; }
"""


def test_wrapped_headers_and_identifiers(spark):
    mpl = "# This Source Code Form is subject to the terms of the Mozilla\n# Public License, v. 2.0. If a copy of the MPL was not distributed\n# with this file, You can obtain one at http://mozilla.org/MPL/2.0/.\n"
    code = "import os\nfor name in os.listdir():\n    print(name, os.path.getsize(name))\n" * 5
    texts = {
        "GPL-3.0": HEADER, "GPL-2.0": HEADER.replace("version 3", "version 2"), "MPL-2.0": mpl + code,
        "MIT": "// SPDX-License-Identifier: MIT\n" + code, "LGPL-2.1": "/* SPDX-License-Identifier: LGPL-2.1-or-later */\n" + code,
        None: "// SPDX-License-Identifier: LicenseRef-Other\n" + code,
    }
    got = scan(spark, [(i, f"{i}.c", t) for i, t in enumerate(texts.values())])
    assert [got[i][0] for i in range(len(texts))] == list(texts)


def test_whole_licence_files_speak_for_their_folders(spark):
    full = dict(TEMPLATES[-10:])
    full["BSD-2-Clause"] = full["BSD-2-Clause"].replace("<year>, <copyright holder>", "2020, A. Person")
    titles = {"GPL-3.0": "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n Copyright (C) 2007 Free Software Foundation, Inc.", "MIT": "MIT License\n"}
    files = [*full.items(), *titles.items()]
    rows = [r for i, (_, t) in enumerate(files) for r in ((2 * i, f"{i}/COPYING", t), (2 * i + 1, f"{i}/src/a.c", "int a;"))]
    got = scan(spark, rows)
    assert [got[2 * i][0] for i in range(len(files))] == [name for name, _ in files]
    assert [got[2 * i + 1][:2] for i in range(len(files))] == [(name, "folder") for name, _ in files]


def test_nearest_licence_above_counts_for_all_files_of_a_large_folder(spark):
    rows = [(0, "LICENSE", "MIT License\n"), (1, "a/b/LICENSE", HEADER)]
    rows += [(i, f"a/b/c/{i}.c" if i % 3 else f"a/{i}.c", "int a;") for i in range(2, 500)]
    got = scan(spark, rows)
    assert all(got[i][:2] == ("GPL-3.0" if i % 3 else "MIT", "folder") for i in range(2, 500))


def test_licences_of_many_folders_are_not_sent_to_all_executors(spark):
    rows = [(2 * i + k, f"{i}/{name}", text) for i in range(50) for k, (name, text) in enumerate([("LICENSE", "MIT License\n"), ("a.c", "int a;")])]
    found = find_licenses(spark.createDataFrame(rows, "doc_id bigint, path string, text string"))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert {(r["license"], r["origin"]) for r in found.collect()} == {("MIT", "header"), ("MIT", "folder")}
