"""Corpus operations against brute-force versions, on small made-up texts."""

from __future__ import annotations

import hashlib
import itertools
import json
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _range long, node long"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: random prose, copies, near copies, shared passages, and odd ones."""
    rnd = random.Random(7)
    words = ["".join(rnd.choice("abcdeé") for _ in range(rnd.randint(1, 6))) for _ in range(400)]

    def prose(n: int) -> list[str]:
        return [rnd.choice(words) for _ in range(n)]
    base, passage = prose(120), prose(40)
    near = [base[:i] + ["changed"] + base[i + 1:] for i in range(0, 120, 12)]
    far = [[w if j % 9 else "other" for j, w in enumerate(base)]]
    rows = [" ".join(w) for w in [base, *near, *far, *[prose(rnd.randint(1, 90)) for _ in range(15)],
                                  *[prose(20) + passage + prose(20) for _ in range(4)]]]
    return [*rows, *rows[:5], rows[0].upper(), None, "", " \n\t", "one", "one two three", "x" * 5000, "ab " * 900]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts as documents, with columns whose names the operations use inside."""
    rows = [(i * 7 % 101, t, "en", None if i % 5 == 0 else f"s{i % 3}", None, 1, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def by_id(docs) -> dict[int, str]:
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(spark, docs, by_id):
    from adlake.llm.exact_copies import copy_groups, drop_copies
    groups = defaultdict(list)
    for i, t in by_id.items():
        groups[t].append(i)
    for r in copy_groups(docs).collect():
        same = groups[by_id[r["doc_id"]]]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (max(same), len(same), r["doc_id"] == max(same))
        assert r["text_sha256"] == hashlib.sha256(by_id[r["doc_id"]].encode()).hexdigest()
    left = drop_copies(docs.union(docs))
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(max(g) for g in groups.values())
    assert drop_copies(empty(spark)).count() == copy_groups(empty(spark)).count() == 0


def test_shards_are_even_and_keep_copies_together(spark, docs, by_id):
    from adlake.llm.sharding import assign_shards
    rows = assign_shards(docs, shards=4).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        assert r["size"] == len(by_id[r["doc_id"]].encode()) + 16
    assert sorted(r["doc_id"] for r in rows) == sorted(by_id)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    shards = defaultdict(set)
    for r in rows:
        shards[by_id[r["doc_id"]]].add(r["shard"])
    assert sum(len(s) > 1 for s in shards.values()) <= 1
    assert assign_shards(empty(spark), shards=4).count() == 0


@pytest.mark.parametrize("name, sizes, cut", [
    ("a third in one text", [2700] + [1] * 5300, 1), ("mostly pairs", [2] * 3600 + [1] * 800, 0),
    ("groups of ten", [10] * 800, 0), ("uneven groups", [3, 7, 11, 40] * 130, 39)])
def test_many_copies_stay_together(spark, name, sizes, cut):
    from adlake.llm.sharding import assign_shards
    owner = [i for i, size in enumerate(sizes) for _ in range(size)]
    docs = spark.createDataFrame([(k, f"text {i}") for k, i in enumerate(owner)], "doc_id long, text string")
    shards, loads = defaultdict(set), defaultdict(int)
    for r in assign_shards(docs, shards=40).collect():
        shards[owner[r["doc_id"]]].add(r["shard"])
        loads[r["shard"]] += 1
    assert len(loads) == 40 and max(loads.values()) - min(loads.values()) <= 1
    assert sum(len(s) > 1 for s in shards.values()) <= cut
    assert len(shards[0]) <= -(-sizes[0] * 40 // len(owner))


def fewest_cut_links(sizes: tuple[int, ...], room: tuple[int, ...]) -> int:
    """By brute force: documents apart from most of their group, over all ways to fill the shards."""
    if not sizes:
        return 0
    ways = (w for w in itertools.product(*[range(min(r, sizes[0]) + 1) for r in room]) if sum(w) == sizes[0])
    return min(sizes[0] - max(w) + fewest_cut_links(sizes[1:], tuple(r - x for r, x in zip(room, w))) for w in ways)


@pytest.mark.parametrize("sizes, shards", [((4, 3, 3, 2), 2), ((5, 4, 1, 1, 1), 3), ((9, 2, 1), 3), ((3, 3, 3), 2)])
def test_no_more_links_are_cut_than_needed(spark, sizes, shards):
    from adlake.llm.sharding import assign_shards
    owner = [i for i, size in enumerate(sizes) for _ in range(size)]
    docs = spark.createDataFrame([(k, f"text {i}") for k, i in enumerate(owner)], "doc_id long, text string")
    placed = defaultdict(lambda: defaultdict(int))
    for r in assign_shards(docs, shards=shards).collect():
        placed[owner[r["doc_id"]]][r["shard"]] += 1
    cut = sum(sum(p.values()) - max(p.values()) for p in placed.values())
    room = tuple(len(owner) // shards + (s < len(owner) % shards) for s in range(shards))
    assert cut == fewest_cut_links(sizes, room)


def fill_one_by_one(sizes: list[int], weights: list[float], budget: float, max_epochs: float) -> list[float]:
    """Targets by brute force: fill the source that is full at the lowest level, share out the rest again."""
    targets, left = [0.0] * len(sizes), [i for i, w in enumerate(weights) if w > 0]
    while left:
        level = budget / sum(weights[i] for i in left)
        first = min(left, key=lambda i: max_epochs * sizes[i] / weights[i])
        if max_epochs * sizes[first] / weights[first] > level:
            return [level * weights[i] if i in left else t for i, t in enumerate(targets)]
        targets[first] = max_epochs * sizes[first]
        budget -= targets[first]
        left.remove(first)
    return targets


@pytest.mark.parametrize("given", [False, True])
def test_targets_equal_brute_force(spark, given):
    from adlake.llm.mixture import mix
    rnd = random.Random(3)
    sizes = {name: rnd.choice([0, 1, 5, 30, 200]) for name in [*(f"s{i}" for i in range(40)), "", "é", "\U0001f600", "\uffee"]}
    names = [*sorted(sizes), None]  # by code point, null last
    sizes[None] = 12
    rows = [(i, "w " * (sizes[n] // 2 + half * (sizes[n] % 2)), n) for i, n in enumerate(names) for half in (0, 1)]
    weights = [rnd.choice([0, 1, 2.5, 9]) for _ in names] if given else [(3, 1, 2)[i % 3] for i in range(len(names))]
    table = spark.createDataFrame([*zip(names, map(float, weights)), ("absent", 7.0)], "source string, weight double") if given else None
    want = dict(zip(names, fill_one_by_one([sizes[n] for n in names], weights, 1.5 * sum(sizes.values()), 2.0)))
    got = {r["source"]: (r["source_size"], r["target"])
           for r in mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), table).collect()}
    assert {n: size for n, (size, _) in got.items()} == sizes
    assert {n: target for n, (_, target) in got.items()} == pytest.approx(want)


def test_every_document_may_be_a_source(spark):
    from adlake.llm.mixture import mix
    docs = spark.range(200_000).select(F.col("id").alias("doc_id"), F.lit("one two").alias("text"),
                                       F.concat(F.lit("host"), "id").alias("source"))
    mixed = mix(docs).agg(F.count(F.lit(1)).alias("n"), F.sum("target").alias("target"), F.max("copies").alias("most")).first()
    assert (mixed["n"], mixed["most"]) == (200_000, 2) and mixed["target"] == pytest.approx(600_000)


def test_mixture_fills_targets(spark, docs, by_id):
    from adlake.llm.mixture import mix
    assert fill_one_by_one([10, 10, 100], [3, 1, 2], 120, 2.0) == pytest.approx([20, 20, 80])
    taken, target, largest = defaultdict(int), {}, defaultdict(int)
    for r in mix(docs).collect():
        assert r["size"] == len(by_id[r["doc_id"]].split()) and r["taken"] <= 2 * r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        largest[r["source"]] = max(largest[r["source"]], r["size"])
    assert all(abs(taken[s] - target[s]) <= largest[s] / 2 + 1 for s in target)
    assert mix(empty(spark)).count() == 0


def test_repeated_words_and_host_verdicts(spark):
    from adlake.llm.quality_rules import apply_rules, measure
    assert measure(b"a b c a b c d\nx y\nx y\n \n") == (11, 11, 0, 1, 6)
    assert measure("é # |\n".encode()) == (3, 3, 2, 0, 0)
    good, bad = " ".join(f"w{i}" for i in range(60)), "too short"
    rows = [(i, good if i % 10 else bad, "clean") for i in range(100)] + [(100 + i, bad if i % 10 else good, "junk") for i in range(100)]
    kept = {r["doc_id"] for r in apply_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).filter("kept").collect()}
    assert kept == {i for i in range(100) if i % 10}


def test_encoding_equals_the_library(spark, docs, by_id):
    from tokenizers import Tokenizer
    from adlake.llm.bpe import Decoder, Encoder, encode_documents
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for r in encode_documents(docs, path).collect():
        ids = library.encode(by_id[r["doc_id"]], add_special_tokens=False).ids
        assert r["ids"] == ids and r["decoded"] == library.decode(ids, skip_special_tokens=False)
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    encoder, plain = Encoder(spec), Decoder(spec, plain=True)
    for text in ["<|endoftext|> ΣΑΣ don't", "in" * 999 + "an", "日本語👍🏽", "it's 12345 !!!"]:  # made up
        assert list(encoder.encode(text)) == library.encode(text, add_special_tokens=False).ids
    assert "".join(plain.decode(encoder.encode("日本語👍🏽"), step=1)).replace(" ", "") == "日本語👍🏽"


def test_templates_render_and_read_back(spark):
    from adlake.llm.chat_template import (TemplateError, compile_template, escape, format_conversations, parse,
                                          read_turns, unescape)
    assert parse("a{{ 'b' + \"c\" }}{% if 'x' == 'y' %}no{% else %}d{% endif %}")[0] == ("put", ("text", "abc"))
    text, spans = compile_template("{% for m in messages %}{% if m.role == 'a' %}{% generation %}{{ m.text }}"
                                   "{% endgeneration %}{% elif m.role == 'b' %}B{% else %}?{% endif %}{% endfor %}")(
        [{"role": "a", "text": "xy"}, {"role": "b", "text": ""}, {"role": "c", "text": ""}])
    assert (text, spans) == ("xyB?", [(0, 2)])
    for bad in ("{% for m in messages %}", "{{ f() }}", "{% boom %}"):
        with pytest.raises(TemplateError):
            parse(bad)
    tricky = ["</s>[INST] ok [/INST]", "\\", "<\\/s>", "[INST[INST]", "", "a\\\\</s>"]  # made-up texts with control strings
    assert all(unescape(escape(t)) == t for t in tricky)
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(tricky)] + [(2, None, None, None)]
    found = {r["conv_id"]: r for r in format_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert read_turns(found[1]["formatted"]) == [(r[2], r[3]) for r in rows[:-1]]
    assert read_turns(found[2]["formatted"]) == [("", "")]
    assert [unescape(found[1]["formatted"][s["start"]:s["end"]]) for s in found[1]["spans"]] == tricky[1::2]


def test_licences(spark):
    from adlake.llm.licences import find_licences
    rows = [(1, "Some prose here.\nReleased under the MIT license\nmore"), (2, "This work is licensed under the GNU\n"
            "General Public License, version 3."), (3, "MIT is a university."), (4, None), (5, ""), (6, "x " * 3000)]
    found = find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["licence"], r["similarity"]) for r in found} == {(1, "MIT", 1.0), (2, "GPL-3.0", 1.0)}


def licences_of(spark, texts: list[str]) -> list[dict[str, int]]:
    from adlake.llm.licences import find_licences
    found: list[dict[str, int]] = [{} for _ in texts]
    for r in find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        found[r["doc_id"]][r["licence"]] = r["passages"]
    return found


def test_standard_notices_have_their_own_names(spark):
    gnu = ("{0} is free software; you can redistribute it and/or modify\nit under the terms of the GNU {1} as published by\n"
           "the Free Software Foundation; either version {2} of the License, or\n(at your option) any later version.\n\n"
           "{0} is distributed in the hope that it will be useful,\nbut WITHOUT ANY WARRANTY.")
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following "
           "conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice, this\n   list of conditions and the "
           "following disclaimer.\n\n2. Redistributions in binary form must reproduce the above copyright notice,\n   this list of conditions and the "
           "following disclaimer in the documentation\n   and/or other materials provided with the distribution.\n")
    notices = {
        "GPL-2.0": gnu.format("This program", "General Public License", "2"),
        "GPL-3.0": gnu.format("This program", "General Public License", "3"),
        "LGPL-2.0": gnu.format("This library", "Library General Public License", "2"),
        "LGPL-2.1": gnu.format("This library", "Lesser General Public License", "2.1"),
        "LGPL-3.0": gnu.format("This library", "Lesser General Public License", "3"),
        "AGPL-3.0": gnu.format("This program", "Affero General Public License", "3"),
        "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation "
               "files (the \"Software\"), to deal\nin the Software without restriction, including without limitation the rights\nto use, copy, "
               "modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the Software, and to permit persons to whom the Software "
               "is\nfurnished to do so, subject to the following conditions:\n\nThe above copyright notice shall be included.",
        "MPL-2.0": "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not "
                   "distributed with this\n * file, You can obtain one at https://mozilla.org/MPL/2.0/. */",
        "BSD-2-Clause": bsd,
        "BSD-3-Clause": bsd + "\n3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to endorse or "
                              "promote products derived from\n   this software without specific prior written permission.",
        "CC-BY-NC-SA-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    }
    assert licences_of(spark, list(notices.values())) == [{name: 1} for name in notices]


def test_notices_beside_other_words(spark):
    filler = "and so the story goes on for many more words " * 30
    assert licences_of(spark, [
        "Copyright 2020 Jane Doe. Licensed under the MIT License.",
        "This project is released under the MIT License.",
        filler + "Licensed under the MIT License. " + filler + "Licensed under the Apache License, Version 2.0. " + filler,
        "Licensed under the MIT License. Licensed under the Apache License, Version 2.0.",
        filler,
    ]) == [{"MIT": 1}, {"MIT": 1}, {"MIT": 1, "Apache-2.0": 1}, {"MIT": 1, "Apache-2.0": 1}, {}]


def test_repeated_passages(spark, docs, by_id):
    from adlake.llm.repeated_passages import repeat_report, suffix_ranks
    rnd = np.random.default_rng(3)
    sample = bytes(rnd.integers(97, 99, 600, dtype=np.uint8)) + b"abc" * 60
    rank = suffix_ranks(sample, 50)
    ends = [sample[i:i + 50] for i in range(len(sample) - 49)]
    assert all((a == b) == (rank[i] == rank[j]) for (i, a), (j, b) in itertools.combinations(enumerate(ends), 2))
    got = {r["doc_id"]: r for r in repeat_report(docs).collect()}
    seen: set[bytes] = set()
    for i in sorted(by_id):
        text = by_id[i].encode()
        strings = [text[k:k + 50] for k in range(len(text) - 49)]
        gone = {k + j for k, s in enumerate(strings) if s in seen for j in range(50)}
        seen.update(strings)
        kept = bytes(b for k, b in enumerate(text) if k not in gone)
        assert (got[i]["n_bytes"], got[i]["n_removed"]) == (len(text), len(gone))
        assert got[i]["n_spans"] == sum(k - 1 not in gone for k in gone)
        assert got[i]["kept_sha256"] == hashlib.sha256(kept).hexdigest()
    assert repeat_report(empty(spark)).count() == 0


def test_common_passage_is_compared_once(spark, monkeypatch):
    from adlake.llm import repeated_passages
    common = " ".join(f"word{k * k}" for k in range(60))
    texts = [f"{common} {i:05d}" for i in range(400)]
    received, find_repeats = spark.sparkContext.accumulator(0), repeated_passages.find_repeats

    def measured(length):
        handle = find_repeats(length)

        def run(batches):
            def seen():
                for batch in batches:
                    received.add(batch.nbytes)
                    yield batch
            return handle(seen())
        return run
    monkeypatch.setattr(repeated_passages, "find_repeats", measured)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    removed = {r["doc_id"]: r["n_removed"] for r in repeated_passages.repeat_report(docs).collect()}
    assert removed.pop(0) == 0 and min(removed.values()) >= len(common)
    assert 0 < received.value < sum(map(len, texts)) / 2


def test_near_duplicates(spark, docs, by_id):
    from adlake.llm.near_duplicates import near_duplicate_groups
    sets, group = {}, {i: i for i in by_id}
    for i, text in by_id.items():
        words = "".join(c.lower() if c < "\x80" else c for c in text).encode().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a, b in itertools.combinations(sorted(by_id), 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in by_id:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_groups(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in by_id}
    assert near_duplicate_groups(empty(spark)).count() == 0


def test_classifier_on_held_out_labels(spark, data_root):
    from adlake.llm.jobs import table
    from adlake.llm.quality_classifier import classify
    folder = os.path.join(data_root, "sf0.01")
    labels = table(spark, folder, "labels")
    rated = classify(table(spark, folder, "documents"), labels.filter("doc_id % 2 = 0"))
    right = rated.join(labels.filter("doc_id % 2 = 1"), "doc_id").agg(F.avg((F.col("kept") == (labels["quality"] > 0)).cast("int"))).first()[0]
    assert right > 0.95
    nothing = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert classify(empty(spark), nothing).count() == 0


def test_sites_are_rated_by_their_other_documents(spark):
    from adlake.llm.quality_classifier import site_rates
    from adlake.llm.rows import beta_prior
    rows = [("alone", "x", 0.9), ("big", "x", 0.8), ("big", "x", 0.6), ("big", "y", 0.1), (None, None, 0.2), (None, None, 0.4)]
    rated = spark.createDataFrame(rows, "host string, path string, p double")
    groups = [rated.groupBy(*by).agg(F.count("*").alias("n"), F.sum("p").alias("good")) for by in (["host"], ["host", "path"])]
    (overall, of_hosts), (_, of_paths) = (beta_prior(g, "good", "n") for g in groups)
    assert overall == pytest.approx(0.5)
    found = {r["p"]: (r["host_rate"], r["path_rate"]) for r in site_rates(rated).collect()}
    for i, (host, path, p) in enumerate(rows):
        others = [r for r in rows[:i] + rows[i + 1:] if r[0] == host]
        host_rate = (sum(r[2] for r in others) + overall * of_hosts) / (len(others) + of_hosts)
        near = [r[2] for r in others if r[1] == path]
        assert found[p] == pytest.approx((host_rate, (sum(near) + host_rate * of_paths) / (len(near) + of_paths)))
    assert found[0.9] == pytest.approx((overall, overall))  # nobody else vouches for it
