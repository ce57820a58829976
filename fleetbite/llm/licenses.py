"""License scans: passages of texts compared with license templates.

A template matches a passage when their word pairs overlap enough (Dice coefficient), wherever
in the text the passage stands. Leaving out what does not occur in the template at either end of
a passage only raises the coefficient, so passages start and end with a pair of the template.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Wording of common public licenses and of the notices that refer to them.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the \"Software\"), to deal in the Software "
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons "
        "to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ],
    "BSD": [
        "Licensed under the BSD License.",
        "Use of this source code is governed by a BSD-style license that can be found in the "
        "LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:",
    ],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written "
        "permission.",
    ],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License."],
    "Zlib": [
        "This software is provided 'as-is', without any express or implied warranty. In no event "
        "will the authors be held liable for any damages arising from the use of this software.",
    ],
    "BSL-1.0": [
        "Distributed under the Boost Software License, Version 1.0. (See accompanying file "
        "LICENSE_1_0.txt or copy at http://www.boost.org/LICENSE_1_0.txt)",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this "
        "file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation; "
        "either version 2 of the License, or (at your option) any later version.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "GNU General Public License, version 3.",
        "This program is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation; "
        "either version 3 of the License, or (at your option) any later version.",
    ],
    "LGPL-2.1": [
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "GNU Lesser General Public License, version 2.1.",
        "This program is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation; "
        "either version 2.1 of the License, or (at your option) any later version.",
    ],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "GNU Lesser General Public License, version 3.",
        "This program is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation; "
        "either version 3 of the License, or (at your option) any later version.",
    ],
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "GNU Affero General Public License, version 3.",
        "This program is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation; "
        "either version 3 of the License, or (at your option) any later version.",
    ],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the "
        "Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If "
        "a copy of the MPL was not distributed with this file, You can obtain one at "
        "http://mozilla.org/MPL/2.0/.",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
        "License.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
        "International License.",
    ],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related "
                "or neighboring rights to this work."],
}
SIMILARITY = 0.8


def template_pairs(templates: dict[str, list[str]]) -> list[tuple[str, list[str], int]]:
    """License, distinct word pairs and number of all word pairs of each template."""
    out = []
    for name, texts in templates.items():
        for text in texts:
            words = re.findall(r"[a-z0-9]+", text.lower())
            out.append((name, sorted({f"{a} {b}" for a, b in zip(words, words[1:], strict=False)}), len(words) - 1))
    return out


def words_of(text: str) -> Column:
    """Runs of a-z and 0-9 after lower-casing."""
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")


def word_pairs(words: str) -> Column:
    """Hashed pairs of adjoining words, in order."""
    return F.array_compact(F.zip_with(
        words, F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1))),
        lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b))))


def best_passages() -> Column:
    """For each place of a template's pair in a text, the likest passage that starts there."""
    def likeness(start: Column, end: Column) -> Column:
        passage = F.slice("pairs", start, end - start + 1)
        return F.struct((2 * F.size(F.array_intersect(passage, "template")) / (
            F.size(F.array_distinct(passage)) + F.size("template"))).alias("similarity"),
            start.alias("start"), end.alias("end"))

    # A passage holds at least `least` pairs of the template, so it cannot end before that many.
    return F.transform("places", lambda start, i: F.array_max(F.transform(
        F.filter(F.slice("places", i + F.col("least"), F.col("longest")), lambda end: end < start + F.col("longest")),
        lambda end: likeness(start, end))))


def outdone(match: Column, other: Column) -> Column:
    """Whether another license fits better where more than half of the shorter passage lies."""
    common = F.least(match["end"], other["end"]) - F.greatest(match["start"], other["start"]) + 1
    shorter = F.least(match["end"] - match["start"], other["end"] - other["start"]) + 1
    return ((other["license"] != match["license"]) & (other["similarity"] > match["similarity"])
            & (2 * common > shorter))


def scan_licenses(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES,
                  similarity: float = SIMILARITY) -> DataFrame:
    """For every row of (doc_id, text): the licenses it carries.

    Returns doc_id, license (the best match; ties by name, null if none), similarity (0 if
    none) and licenses (all that match, by name). Of licenses that match the same passage, only
    the likest counts. A null or empty text, or one of a single word, matches nothing. An empty
    table gives an empty one. Texts of any length are scanned whole, in time that grows with them.
    Rows that share a doc_id get the matches of all of them. Other columns are ignored.
    """
    rows = [(name, pairs, math.ceil(len(pairs) * similarity / (2 - similarity) - 1e-9),
             math.floor(n * (2 - similarity) / similarity + 1e-9))
            for name, pairs, n in template_pairs(templates)]

    def hashed(pairs) -> Column:
        return F.array(*[F.xxhash64(*map(F.lit, p.split())) for p in sorted(pairs)])

    known = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(least).alias("least"), F.lit(longest).alias("longest"),
                               hashed(pairs).alias("template")) for name, pairs, least, longest in rows])
    every = hashed({p for row in rows for p in row[1]})
    # Two passages that overlap both reach into one cell, and a cell holds few of them.
    cell = max(longest for *_, longest in rows)
    passage = ["license", "similarity", "start", "end"]
    found = (docs.where("text is not null")
             .select("doc_id", F.monotonically_increasing_id().alias("row"), words_of("text").alias("words"))
             .select("doc_id", "row", word_pairs("words").alias("pairs"))
             .withColumn("hits", F.array_intersect("pairs", every))
             .where(F.size("hits") > 0)
             .select("doc_id", "row", "pairs", F.inline(F.filter(known, lambda t: (t["least"] <= F.size("hits")) & (
                 F.size(F.array_intersect("hits", t["template"])) >= t["least"]))))
             .withColumn("places", F.filter(F.sequence(F.lit(1), F.size("pairs")), lambda i: F.array_contains(
                 F.col("template"), F.get("pairs", i - 1))))
             .select("doc_id", "row", "license", F.inline(best_passages()))
             .where(F.col("similarity") >= similarity)
             .withColumn("cell", F.explode(F.array_distinct(F.transform(
                 F.array("start", "end"), lambda at: F.floor(at / cell)))))
             .groupBy("doc_id", "row", "cell").agg(F.collect_list(F.struct(*passage)).alias("matches"))
             .select("doc_id", "row", F.inline(F.transform("matches", lambda m: F.struct(
                 *[m[c].alias(c) for c in passage],
                 F.exists("matches", lambda other: outdone(m, other)).alias("beaten")))))
             .groupBy("doc_id", "row", *passage).agg(F.bool_or("beaten").alias("beaten"))
             .where("not beaten"))
    per_doc = (found.groupBy("doc_id", "license").agg(F.max("similarity").alias("similarity"))
               .groupBy("doc_id").agg(F.sort_array(F.collect_set("license")).alias("licenses"),
                                      F.min(F.struct(-F.col("similarity"), "license")).alias("best")))
    return docs.select("doc_id").join(per_doc, "doc_id", "left").select(
        "doc_id", F.col("best.license").alias("license"),
        F.coalesce(-F.col("best.col1"), F.lit(0.0)).alias("similarity"),
        F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"))
