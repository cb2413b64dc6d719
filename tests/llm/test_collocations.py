"""Collocations against a brute-force count, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter


def brute(texts: list[tuple[str | None, str | None]], least: int, top: int) -> set[tuple]:
    counts: dict[str, Counter] = {}
    for lang, text in texts:
        found = counts.setdefault(lang or "und", Counter())
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            found.update(tuple(words[i:i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    rows = set()
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        wanted = [p for p, c in f.items() if len(p) > 1 and c >= least]
        scored = []
        for p in wanted:
            inside = any(len(q) > len(p) and f[q] >= f[p] and any(q[i:i + len(p)] == p for i in range(len(q)))
                         for q in wanted)
            if not inside:
                score, k = min((1000 * f[p] * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        rows |= {(lang, rank, p.decode(), -a, left, right, n, -score)
                 for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)}
    return rows


def made_up_texts(seed: int) -> list[tuple[str | None, str | None]]:
    rnd = random.Random(seed)
    words = ["the", "The", "of", "a", "é", "É", "x y", "new", "york", "city", "hot", "dog"]
    common = "new york city hall opens"

    def text() -> str:
        return "".join(rnd.choice([*words, common, common.upper()]) + rnd.choice([" ", " ", "  ", "\t", ", ", ".", "\n"])
                       for _ in range(rnd.randint(1, 60)))
    return [(rnd.choice(["en", "en", "fr", None]), text()) for _ in range(300)] + [("en", None), ("en", ""), (None, "...")]


def test_collocations_equal_a_brute_force_count(spark):
    from adlake.llm.collocations import collocations
    texts = made_up_texts(1)
    docs = spark.createDataFrame([(*t, 1) for t in texts], "lang string, text string, prefix int").repartition(3)
    for least, top in ((20, 2000), (40, 7)):
        found = collocations(docs, least, top=top).collect()
        assert len(found) == len({tuple(r) for r in found})
        assert {tuple(r) for r in found} == brute(texts, least, top)
    assert collocations(docs.limit(0)).count() == 0


def test_spilled_runs_add_up(spark):
    from adlake.llm.collocations import PhraseTrie, phrase_counts
    docs = spark.createDataFrame([("en", t) for _, t in made_up_texts(2)], "lang string, text string").repartition(2)
    plain, small = [{(r["phrase"], r["f"]) for r in phrase_counts(docs, 10, room=room)[0].collect()} for room in (10**6, 50)]
    assert plain == small and len(plain) > 50
    trie, want, rnd = PhraseTrie(burst=5), Counter(), random.Random(3)
    for _ in range(5000):
        phrase = tuple(rnd.choices(range(9), k=rnd.randint(1, 4)))
        trie.add(phrase, 2)
        want[phrase] += 2
    got = Counter()
    for keep in (trie.size // 2, 0):
        for phrase, n in trie.spill(keep):
            got[phrase] += n
        assert trie.size <= keep
    assert got == want


def test_a_phrase_leaves_one_part_once_whatever_the_number_of_tasks():
    """Tasks send at most two windows for a word, not every frequent phrase they have seen."""
    import numpy as np
    import pyarrow as pa
    from adlake.llm.collocations import count_words, merged_runs, sorted_runs, word_keys
    tasks = [pa.RecordBatch.from_pylist([{"lang": lang or "und", "text": text} for lang, text in made_up_texts(seed)])
             for seed in range(4, 10)]
    rows = pa.Table.from_batches(list(count_words(iter(tasks))))
    n_words = sum(r["n"] for r in rows.to_pylist() if r["word"] == "")
    words = rows.filter(pa.compute.not_equal(rows["word"], "")).group_by(["lang", "word"]).aggregate([("n", "sum")])
    keys = word_keys(words)
    order = np.argsort(keys)
    runs = pa.Table.from_batches([run for task in tasks for run in sorted_runs(keys[order], order + 1, 5, 3, 500)(iter([task]))])
    windows = sum(int(np.frombuffer(c, np.uint32).sum()) for c in runs["counts"].to_pylist())
    assert n_words < windows <= 2 * n_words
    parts = [merged_runs(words, 5, 20)(runs.filter(pa.compute.equal(runs["part"], part))).to_pylist() for part in range(3)]
    found = [(r["lang"], r["phrase"]) for part in parts for r in part]
    assert all(parts) and len(found) == len(set(found)) > 500
