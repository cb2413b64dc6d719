"""Find licence notices by comparing passages with licence templates.

Texts and templates are normalised to lower-case words.  A passage is a line, a paragraph
of several lines, or any run of as many words as a template has, so a notice is found
beside other words and in texts without line breaks.  A passage's set of word bigrams is
compared with a template's by the Dice coefficient, 2 * shared / (passage + template).

Reaching the threshold takes a number of shared bigrams, so texts without any of a
template's telling bigrams are left out first, and runs of words start only where enough
shared ones follow.  Where passages overlap, the one that shares most with its template
counts: a longer notice says more than the short one inside it, and the right version
shares more than another.

Null and empty texts, and passages of fewer than two words, have no licence.  Repeated
passages of a document count once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _gnu_notices(name: str, versions: dict[str, str], any_version: str) -> list[tuple[str, str]]:
    """The notices of a GNU licence, for each version and for none in particular."""
    terms = f"is free software: you can redistribute it and/or modify it under the terms of the GNU {name}"
    fsf = "as published by the Free Software Foundation"
    found = [(any_version, f"{terms} {fsf}."), (any_version, f"This work is licensed under the GNU {name}.")]
    for number, licence in versions.items():
        found += [(licence, text) for text in (
            f"{terms} {fsf}, either version {number} of the License, or (at your option) any later version.",
            f"{terms} {fsf}, version {number} of the License.",
            f"{terms} version {number} {fsf}.",
            f"This work is licensed under the GNU {name}, version {number}.")]
    return found


def _creative_commons_notices() -> list[tuple[str, str]]:
    """The notices of every Creative Commons licence and version."""
    kinds = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
             "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
             "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
    versions = {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}
    return [(f"CC-{kind}-{number}", text) for kind, name in kinds.items() for number, reach in versions.items()
            for text in (f"Licensed under CC {kind} {number}.",
                         f"This work is licensed under a Creative Commons {name} {number} {reach} License.")]


_APACHE = "Licensed under the Apache License, Version 2.0"
_APACHE_FILE = f"{_APACHE} (the \"License\"); you may not use this file except in compliance with the License."
_MPL = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
_BSD_2 = (f"{_BSD}: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
          "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
          "following disclaimer in the documentation and/or other materials provided with the distribution.")
_BSD_NAMES = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
              "derived from this software without specific prior written permission.")

#: SPDX licence identifiers and notices by which authors apply them.
TEMPLATES = [
    ("Apache-2.0", f"{_APACHE}."),
    ("Apache-2.0", _APACHE_FILE),
    ("Apache-2.0", f"{_APACHE_FILE} You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
     "applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT "
     "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions "
     "and limitations under the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Distributed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
     "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, "
     "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished "
     "to do so, subject to the following conditions:"),
    *_gnu_notices("General Public License", {"1": "GPL-1.0", "2": "GPL-2.0", "3": "GPL-3.0"}, "GPL-1.0-or-later"),
    *_gnu_notices("Library General Public License", {"2": "LGPL-2.0"}, "LGPL-2.0-or-later"),
    *_gnu_notices("Lesser General Public License", {"2": "LGPL-2.0", "2.1": "LGPL-2.1", "3": "LGPL-3.0"}, "LGPL-2.0-or-later"),
    *_gnu_notices("Affero General Public License", {"3": "AGPL-3.0"}, "AGPL-3.0-or-later"),
    ("BSD-3-Clause", _BSD),
    ("BSD-2-Clause", _BSD_2),
    ("BSD-3-Clause", f"{_BSD_2} 3. {_BSD_NAMES}"),
    ("BSD-4-Clause", f"{_BSD_2} 3. All advertising materials mentioning features or use of this software must display the following "
     f"acknowledgement: This product includes software developed by the organization. 4. {_BSD_NAMES}"),
    ("MPL-2.0", _MPL),
    ("MPL-2.0", f"{_MPL} If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    *_creative_commons_notices(),
]


def _once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once; the optimizer may copy others into each use."""
    return rows.withColumn(name, F.explode(F.array(value)))


def _with_bigrams(texts: DataFrame) -> DataFrame:
    """Add ``words``, where a line's first word keeps its line breaks, and ``bigrams``, hashed."""
    normal = F.btrim(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}\n]+", " "), F.lit(" \n"))
    marked = F.regexp_replace(normal, r" ?\n ?(\n?)[ \n]*", " \n$1")
    rows = _once(texts, "words", F.split(marked, " "))
    pairs = F.zip_with("words", F.slice("words", 2, F.size("words")),
                       lambda a, b: F.xxhash64(F.ltrim(a, F.lit("\n")), F.ltrim(b, F.lit("\n"))))
    return _once(rows, "bigrams", F.slice(pairs, 1, F.greatest(F.size("words") - 1, F.lit(0))))


def _first_words(breaks: str) -> Column:
    """Places of the words that follow line breaks, and of the first word."""
    places = F.transform("words", lambda w, i: F.when((i == 0) | F.startswith(w, F.lit(breaks)), i))
    return F.filter(places, lambda i: i.isNotNull())


def _blocks(starts: Column) -> Column:
    """Lines or paragraphs from the places of their first words: start, length in bigrams."""
    return F.transform(starts, lambda s, i: F.struct(
        s.alias("start"), (F.coalesce(F.get(starts, i + 1), F.size("words")) - s - 1).alias("length")))


def _prepared(spark: SparkSession, templates: Sequence[tuple[str, str]], threshold: float) -> tuple[DataFrame, list[int], list[int]]:
    """The templates' bigrams as a small table, all of them, and those of which every match has one."""
    rows, known, telling = [], set(), set()
    for row in _with_bigrams(spark.createDataFrame(templates, "licence string, text string")).collect():
        size = {b: len(first + second) for b, first, second in zip(row["bigrams"], row["words"], row["words"][1:])}
        needed = math.ceil(len(size) * threshold / (2 - threshold) - 1e-9)
        rows.append((row["licence"], list(size), len(row["bigrams"]), needed))
        known.update(size)
        # A match lacks at most len - needed of them.  Long words are rare, so few other texts have those.
        telling.update(sorted(size, key=lambda b: (-size[b], b))[:len(size) - needed + 1])
    table = spark.createDataFrame(rows, "licence string, template array<long>, span int, needed int")
    return table, sorted(known), sorted(telling)


def find_licences(docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES,
                  threshold: float = 0.8) -> DataFrame:
    """One row per document and licence found in it: doc_id, licence, similarity, passages."""
    table, known, telling = _prepared(docs.sparkSession, templates, threshold)
    texts = _with_bigrams(docs.select("doc_id", "text")).filter(F.exists("bigrams", lambda b: b.isin(telling)))
    places = F.transform("bigrams", lambda b, i: F.struct(i.alias("at"), b.alias("bigram")))
    texts = _once(texts, "hits", F.filter(places, lambda h: h["bigram"].isin(known)))
    texts = _once(_once(texts, "lines", _first_words("\n")), "paragraphs", _first_words("\n\n"))
    texts = (_once(texts, "blocks", F.array_union(_blocks(F.col("lines")), _blocks(F.col("paragraphs"))))
             .select("doc_id", F.xxhash64("text").alias("text"), "bigrams", "hits", "blocks"))
    near = texts.join(F.broadcast(table), F.size(F.array_intersect("template", F.col("hits.bigram"))) >= F.col("needed"))
    near = _once(near, "own", F.transform(F.filter("hits", lambda h: F.array_contains("template", h["bigram"])), lambda h: h["at"]))
    dense = F.filter("own", lambda at, i: F.get("own", i + F.col("needed") - 1) - at < F.col("span"))
    last = F.greatest(F.size("bigrams") - F.col("span"), F.lit(0))
    runs = F.transform(dense, lambda at: F.struct(F.least(at, last).alias("start"), F.col("span").alias("length")))
    blocks = F.filter("blocks", lambda b: b["length"] >= F.col("needed"))
    passages = (near.withColumn("passage", F.explode(F.array_union(blocks, runs)))
                .select("doc_id", "text", "licence", "template", "passage.*",
                        F.array_distinct(F.slice("bigrams", F.col("passage.start") + 1, F.col("passage.length"))).alias("set")))
    shared = F.size(F.array_intersect("set", "template"))
    matches = (passages.withColumn("shared", shared)
               .withColumn("similarity", 2.0 * F.col("shared") / (F.size("set") + F.size("template")))
               .filter(F.col("similarity") >= threshold)
               .groupBy("doc_id", "text", "start", "length")
               .agg(F.max(F.struct("shared", "similarity", "licence", F.xxhash64("set").alias("digest"))).alias("best")))
    ranked = F.sort_array(F.collect_list(F.struct("best.*", "start", "length")), asc=False)

    def add(chosen: Column, new: Column) -> Column:
        taken = F.exists(chosen, lambda c: (c["start"] < new["start"] + new["length"]) & (new["start"] < c["start"] + c["length"]))
        return F.when(taken, chosen).otherwise(F.concat(chosen, F.array(new)))
    notices = (matches.groupBy("doc_id", "text").agg(ranked.alias("ranked"))
               .select("doc_id", F.explode(F.aggregate("ranked", F.slice("ranked", 1, 0), add)).alias("notice")))
    return (notices.groupBy("doc_id", F.col("notice.licence").alias("licence"))
            .agg(F.max("notice.similarity").alias("similarity"), F.count_distinct("notice.digest").alias("passages")))
