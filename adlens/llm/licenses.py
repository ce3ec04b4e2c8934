"""The licence of each file: from its own notices, or from its directory.

*Notices.*  A file that declares its licence in an SPDX tag has that one.
Otherwise the whole text is compared with the full texts of common licences
(``license_texts``), their standard file headers and the phrases that name
them, by the cosine of TF-IDF vectors over runs of three words, as far as
they are the template's.  So neither line breaks and comment signs nor other
text around a notice matter.  A run weighs more the fewer licences have it.
Of the templates that a file has, the one with most weight found, less the
weight missing, names the licence: that tells a text from its near relatives.

*Directories.*  A licence file (LICENSE, COPYING and the like) speaks for its
directory.  A file without a notice takes the licence of the nearest directory
above it that has one.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from importlib.resources import files as package_files

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.decontamination import BETWEEN, words
from adlens.session import checkpoint_root, join_back

# SPDX identifier and the names that notices call the licence by.
NAMES = [
    ("Apache-2.0", ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0 License"]),
    ("Artistic-2.0", ["Artistic License 2.0"]),
    ("BSD-2-Clause", ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"]),
    ("BSD-3-Clause", ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"]),
    ("BSL-1.0", ["Boost Software License, Version 1.0"]),
    ("CC0-1.0", ["CC0 1.0", "Creative Commons CC0 1.0 Universal"]),
    ("EPL-1.0", ["Eclipse Public License v1.0", "Eclipse Public License 1.0"]),
    ("EPL-2.0", ["Eclipse Public License v2.0", "Eclipse Public License v. 2.0", "Eclipse Public License 2.0"]),
    ("ISC", ["ISC License"]),
    ("MIT", ["MIT License", "MIT Licence"]),
    ("MPL-2.0", ["Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "Mozilla Public License, Version 2.0"]),
    ("Zlib", ["zlib License"]),
]
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
GNU = [("GPL", "General", ["1", "2", "3"]), ("AGPL", "Affero General", ["3"]), ("LGPL", "Lesser General", ["2", "2.1", "3"]), 
       ("LGPL", "Library General", ["2"])]
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.
You should have received a copy of the {name} along with this program."""
HEADERS = [
    ("Apache-2.0", """you may not use this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the
License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]
RUN = 3
THRESHOLD = 0.85
# A template of fewer words is a phrase, and counts only when all of it is there.
PHRASE = 20
SPDX_TAG = r"SPDX-License-Identifier:[ \t]*(\(*[A-Za-z0-9][\w.+:-]*\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[A-Za-z0-9][\w.+:-]*\)*)*)"
# Every template has one of these.
TELLING = r"(?i)licen[cs]e|permission|redistribut|unencumbered|commons|\bcc|\b[al]?gpl"
LICENCE_FILE = r"(?i)^(un)?licen[cs]e|^copying"


def templates() -> list[tuple[str, str]]:
    """``(SPDX identifier, text)`` of every phrase, header and full text."""
    named = [(license, name) for license, names in NAMES for name in names]
    for code, name in CREATIVE_COMMONS.items():
        for version in ("4.0", "3.0"):
            named += [(f"CC-{code}-{version}", f"CC {code} {version}"), (f"CC-{code}-{version}", f"Creative Commons {name} {version}")]
    headers = []
    for code, kind, versions in GNU:
        name = f"GNU {kind} Public License"
        for version in versions:
            license = f"{code}-{version if '.' in version else version + '.0'}"
            named += [(license, f"{n}{v}{version}") for n in (name, f"GNU {code}", code) for v in (", version ", " v")]
            named += [(license, text) for text in (f"{code}v{version}", f"GNU {code}v{version}", f"version {version} of the {name}")]
            headers += [(license, GNU_HEADER.format(name=name, version=version)), (license, f"{name} Version {version}")]
    phrases = [(license, f"{under} {name}") for license, name in named for under in (
        "under", "under the", "under a", "under the terms of", "under the terms of the", "licensed under", "released under")]
    folder = package_files("adlens.llm") / "license_texts"
    full = [(f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in sorted(folder.iterdir(), key=lambda f: f.name)]
    return phrases + headers + HEADERS + full


def _weights() -> tuple[dict[str, list[tuple[int, float]]], list[tuple[int, str, float, float]]]:
    """By run of words, the templates that have it and its squared weight; and
    each template's number, licence, squared length and least score."""
    runs, having = [], defaultdict(set)
    for license, text in templates():
        w = [x for x in re.split(BETWEEN, text.lower()) if x]
        runs.append((license, {" ".join(w[i: i + RUN]) for i in range(len(w) - RUN + 1)}, len(w)))
        for run in runs[-1][1]:
            having[run].add(license)
    licenses = len({license for license, _, _ in runs})
    weight = {run: (math.log(licenses / len(names)) + 1) ** 2 for run, names in having.items()}
    where = defaultdict(list)
    for k, (_, own, _) in enumerate(runs):
        for run in own:
            where[run].append(k)
    # A rounding error must not make a complete phrase incomplete.
    return {run: (ks, weight[run]) for run, ks in where.items()}, [
        (k, license, sum(weight[r] for r in own), THRESHOLD if n >= PHRASE else 1 - 1e-9) for k, (license, own, n) in enumerate(runs) if own]


def notices(files: DataFrame) -> DataFrame:
    """``(path, license, score)``: the best notice of each file that has one."""
    spark = files.sparkSession
    where, known = _weights()
    runs = F.broadcast(spark.createDataFrame([(r, ks, v) for r, (ks, v) in where.items()], "run string, ks array<int>, v double"))
    known = F.broadcast(spark.createDataFrame(known, "k int, license string, length double, least double"))

    telling = files.where(F.col("text").rlike(TELLING))
    tag = F.regexp_extract("text", SPDX_TAG, 1)
    tagged = telling.select("path", tag.alias("license")).where("license != ''").groupBy("path").agg(F.min("license").alias("license"))
    texts = telling.select("path", words("text").alias("w"))
    # A text of fewer words makes shorter runs, which no template has.
    own = F.transform(F.sequence(F.lit(0), F.size("w") - RUN), lambda i: F.concat_ws(" ", *[F.get("w", i + k) for k in range(RUN)]))
    found = texts.select("path", F.explode(F.array_distinct(own)).alias("run")).join(runs, "run").dropDuplicates(["path", "run"])
    sums = found.select("path", "v", F.explode("ks").alias("k")).groupBy("path", "k").agg(F.sum("v").alias("s")).join(known, "k") \
        .withColumn("score", F.least(F.lit(1.0), F.sqrt(F.col("s") / F.col("length")))).where("score >= least")
    best = sums.groupBy("path").agg(F.max(F.struct((2 * F.col("s") - F.col("length")).alias("net"), "license", "score")).alias("b"))
    return best.select("path", "b.license", "b.score").join(tagged.withColumnRenamed("license", "tag"), "path", "full").select(
        "path", F.coalesce("tag", "license").alias("license"), F.when(F.col("tag").isNotNull(), 1.0).otherwise(F.col("score")).alias("score"))


def file_licenses(files: DataFrame) -> DataFrame:
    """Every row of ``files`` (``path``, ``text``) without its text, with

    * ``license``: an SPDX identifier, or the expression that the file's SPDX tag
      has, or NULL if none is found,
    * ``score``: the cosine of the notice it comes from, 1 for a tag,
    * ``license_from``: the path that has the notice, the file's own or a
      licence file's.

    Other columns stay; columns of those names are replaced.  Rows that repeat
    a path are one file with all their notices.  A NULL path has no licence.
    """
    checkpoint_root(files.sparkSession)
    found = notices(files.select("path", "text").where("path is not null")).checkpoint()
    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    speaking = found.where(F.regexp_extract("path", r"([^/]*)$", 1).rlike(LICENCE_FILE)) \
        .groupBy(folder.alias("dir")).agg(F.max(F.struct("score", "license", F.col("path").alias("license_from"))).alias("up"))
    rest = files.drop("text", "license", "score", "license_from")
    paths = files.select("path").where("path is not null").distinct().join(found.select("path"), "path", "left_anti")
    steps = F.split(folder, "/")
    above = paths.withColumn("depth", F.explode(F.sequence(F.lit(0), F.size(steps)))) \
        .withColumn("dir", F.array_join(F.slice(steps, F.lit(1), F.col("depth")), "/")).dropDuplicates(["path", "dir"])
    inherited = join_back(above, speaking, "dir").groupBy("path").agg(F.max_by("up", "depth").alias("up")).select("path", "up.*")
    known = found.withColumn("license_from", F.col("path")).unionByName(inherited)
    return rest.join(known, "path", "left")
