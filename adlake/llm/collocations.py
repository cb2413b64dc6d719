"""Find word sequences that occur far more often than their parts suggest.

The texts are read twice.  The first time single words are counted; the frequent ones are
numbered, the most frequent first, and only they can be part of a frequent phrase.  The second
time, each word starts one window: the numbers of the frequent words from there on, up to the
longest phrase or the end of the piece.  Windows travel in sorted runs to the part that owns
their first three words, so all occurrences of a phrase meet in one place.  At most two
windows are sent for a word, whatever the number of tasks or of frequent phrases.

Each part merges its runs and gathers its frequent phrases in a HAT-trie: a shallow trie over
word numbers whose leaves are hash containers, which burst into nodes when they grow.  Pairs
are sent apart from longer windows, so a pair such as "of the" does not draw all that follows
it into one part.  Words are told apart by 64-bit hashes.

Null texts count as empty and a null language as ``und``; empty tables give no phrases.
Rows that repeat a document count again.  Other columns are not read.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlake.llm.rows import saved, slices
from adlake.llm.shingles import mix
from adlake.llm.spans import SpanHasher, joined

_FOLD = np.arange(256)
_FOLD[65:91] += 32
_BREAK = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_BETWEEN = _BREAK | np.isin(np.arange(256), list(b" \t"))
Phrase = tuple[int, ...]


class PhraseTrie:
    """Counts of word-number sequences, in hash containers that burst.

    A node maps a word to a container, which maps the words after it to a count, or, once
    the container has burst, to another node.  ``depth`` bounds the nodes above a leaf.
    """

    def __init__(self, burst: int = 4096, depth: int = 2) -> None:
        self.burst, self.depth = burst, depth
        self.root: dict = {}
        self.sizes: dict[int, int] = {}
        self.size = 0

    def add(self, phrase: Phrase, count: int) -> None:
        container, rest, level = self.root.get(phrase[0]), phrase[1:], 1
        if container is None:
            container = self.root[phrase[0]] = [{}, False]
        while container[1]:  # burst: its keys are single words
            below = container[0].get(rest[0] if rest else None)
            if below is None:
                below = container[0][rest[0] if rest else None] = [{}, False]
            container, rest, level = below, rest[1:], level + 1
        leaf = container[0]
        if rest in leaf:
            leaf[rest] += count
            return
        leaf[rest] = count
        self.size += 1
        self.sizes[phrase[0]] = self.sizes.get(phrase[0], 0) + 1
        if len(leaf) > self.burst and level < self.depth:
            nodes: dict = {}
            for tail, n in leaf.items():
                nodes.setdefault(tail[0] if tail else None, [{}, False])[0][tail[1:]] = n
            container[:] = [nodes, True]

    def _walk(self, container: list, prefix: Phrase) -> Iterator[tuple[Phrase, int]]:
        for key, value in container[0].items():
            if container[1]:
                yield from self._walk(value, prefix if key is None else (*prefix, key))
            else:
                yield (*prefix, *key), value

    def spill(self, keep: int) -> Iterator[tuple[Phrase, int]]:
        """Take out whole subtrees, the largest first, until ``keep`` phrases are left."""
        for word in sorted(self.sizes, key=self.sizes.get, reverse=True):
            if self.size <= keep:
                return
            yield from self._walk(self.root.pop(word), (word,))
            self.size -= self.sizes.pop(word)


class Tokens:
    """The words of many texts in one language as hashes, and the piece in which each lies."""

    def __init__(self, hasher: SpanHasher, texts: pa.Array, lang: str) -> None:
        self.text, _ = joined(texts, b"\n")
        inside = np.zeros(len(self.text) + 1, np.int8)
        inside[1:] = ~_BETWEEN[self.text]  # the last byte is a gap
        edges = np.flatnonzero(np.diff(inside))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.words = mix(hasher.hashes(self.text, self.starts, self.ends) ^ np.uint64(zlib.crc32(lang.encode())))
        self.pieces = np.cumsum(_BREAK[self.text])[self.starts]

    def spelt(self, places: np.ndarray) -> pa.Array:
        """The words at some places, with small letters for A-Z."""
        edges = np.append(np.column_stack([self.starts, self.ends]).ravel(), len(self.text)).astype(np.int64)
        folded = _FOLD.astype(np.uint8)[self.text]
        return pa.Array.from_buffers(pa.large_string(), len(edges) - 1,  # words and gaps in turn
                                     [None, pa.py_buffer(edges), pa.py_buffer(folded)]).take(pa.array(2 * places)).cast(pa.string())


def by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Tokens]]:
    hasher = SpanHasher(_FOLD)
    for batch in slices(batches, 2 << 20):
        langs = batch.column("lang").to_numpy(zero_copy_only=False)
        for lang in sorted(set(langs)):
            tokens = Tokens(hasher, batch.column("text").filter(pa.array(langs == lang)), lang)
            if len(tokens.words):
                yield lang, tokens


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs in a few texts: lang, word, n.  The empty word counts them all."""
    for lang, tokens in by_language(batches):
        _, first, counts = np.unique(tokens.words, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * (len(first) + 1)), pa.concat_arrays([tokens.spelt(first), pa.array([""])]),
             pa.array(np.append(counts, len(tokens.words)))], names=["lang", "word", "n"])


def word_keys(words: pa.Table) -> np.ndarray:
    """The hashes that words have in texts of their language."""
    keys, langs = np.zeros(len(words), np.uint64), words.column("lang").to_numpy()
    for lang in set(langs):
        keys[langs == lang] = Tokens(SpanHasher(_FOLD), words.column("word").filter(pa.array(langs == lang)), lang).words
    return keys


def windows(tokens: Tokens, known: np.ndarray, numbers: np.ndarray, longest: int) -> np.ndarray:
    """A row for each word that starts a phrase: the numbers of its frequent words, then zeros.

    ``known`` holds the sorted hashes of the frequent words and ``numbers`` their numbers.
    Windows of three words or more come a second time, cut to their first two.
    """
    at = np.minimum(np.searchsorted(known, tokens.words), len(known) - 1)
    ids = np.where(known[at] == tokens.words, numbers[at], 0).astype(np.uint32)
    found = np.zeros((len(ids), max(longest, 3)), np.uint32)
    found[:, 0] = ids
    for n in range(1, min(longest, len(ids))):
        together = (tokens.pieces[n:] == tokens.pieces[:-n]) & (found[:-n, n - 1] > 0)
        found[:-n, n] = np.where(together, ids[n:], 0)
    found = found[found[:, 1] > 0]
    pairs = found.copy()
    pairs[:, 2:] = 0
    return np.concatenate([found[found[:, 2] > 0], pairs])


def in_order(rows: np.ndarray) -> np.ndarray:
    """The order that sorts rows of numbers by their first column, then the second, and so on."""
    width = rows.shape[1]
    keys = [rows[:, i].astype(np.uint64) << np.uint64(32) | rows[:, i + 1] for i in range(0, width - 1, 2)]
    return np.lexsort([*([rows[:, -1]] if width % 2 else []), *keys[::-1]])


def starts_of(rows: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts."""
    return np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]).any(axis=1)))


def squeezed(rows: np.ndarray) -> bytes:
    """Sorted rows of numbers, compressed: all first bytes, then all second bytes, and so on."""
    return pa.compress(np.ascontiguousarray(rows).view(np.uint8).tobytes("F"), "zstd", asbytes=True)


def unsqueezed(data: bytes, n: int, width: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * n * width, "zstd"), np.uint8).reshape(4 * width, n)
    return np.ascontiguousarray(planes.T).view(np.uint32)


def sorted_runs(known: np.ndarray, numbers: np.ndarray, longest: int, parts: int,
                room: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The windows of a task's texts in sorted runs, one for each part: part, windows, counts.

    A task holds about ``room`` windows before it sends them.
    """
    def packed(found: list[np.ndarray]) -> pa.RecordBatch:
        rows = np.concatenate(found)
        rows = rows[in_order(rows)]
        starts = starts_of(rows)
        rows, counts = rows[starts], np.diff(np.append(starts, len(rows))).astype(np.uint32)
        key = np.zeros(len(rows), np.uint64)
        for column in rows[:, :3].T:
            key = mix(key * np.uint64(3) + column)
        part = (key % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        rows, counts, part = rows[order], counts[order], part[order]
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        runs = [(int(part[a]), squeezed(rows[a:b]), counts[a:b].tobytes()) for a, b in zip(cuts, cuts[1:])]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*runs)], names=["part", "windows", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[np.ndarray] = []
        for _, tokens in by_language(batches):
            rows = windows(tokens, known, numbers, longest)
            if len(rows):
                found.append(rows)
            if sum(map(len, found)) > room:
                yield packed(found)
                found = []
        if found:
            yield packed(found)
    return run


def merged_runs(words: pa.Table, longest: int, least: int) -> Callable[[pa.Table], pa.Table]:
    """The phrases of a part that occur ``least`` times: lang, phrase, n_words, f."""
    def run(runs: pa.Table) -> pa.Table:
        width = max(longest, 3)
        rows = np.concatenate([unsqueezed(w, len(c) // 4, width) for w, c in
                               zip(runs.column("windows").to_pylist(), runs.column("counts").to_pylist())])
        counts = np.frombuffer(b"".join(runs.column("counts").to_pylist()), np.uint32)
        order = in_order(rows)
        rows, counts = rows[order], counts[order]
        trie = PhraseTrie()
        for n in range(2, longest + 1):
            chosen = rows[:, 2] == 0 if n == 2 else rows[:, n - 1] > 0
            phrases, times = rows[chosen, :n], counts[chosen]
            if len(phrases):
                starts = starts_of(phrases)
                f = np.add.reduceat(times, starts, dtype=np.int64)
                for phrase, count in zip(phrases[starts[f >= least]].tolist(), f[f >= least].tolist()):
                    trie.add(tuple(phrase), count)
        found = list(trie.spill(0))
        lang, text = words.column("lang"), words.column("word")
        used = sorted({w for phrase, _ in found for w in phrase})
        at = pa.array(used, pa.int64())
        spelt = dict(zip(used, text.take(pc.subtract(at, 1)).to_pylist()))
        langs = lang.take(pa.array([p[0] - 1 for p, _ in found], pa.int64()))
        return pa.table({"lang": langs, "phrase": pa.array([" ".join([spelt[w] for w in p]) for p, _ in found], pa.string()),
                         "n_words": pa.array([len(p) for p, _ in found], pa.int32()),
                         "f": pa.array([n for _, n in found], pa.int64())})
    return run


def phrase_counts(docs: DataFrame, least: int = 100, longest: int = 5, room: int = 1_000_000,
                  part_bytes: int = 4 << 20) -> tuple[DataFrame, DataFrame]:
    """Words and phrases of up to ``longest`` words that occur ``least`` times in a language
    (lang, phrase, n_words, f), and all word occurrences per language (lang, n).

    The frequent words, but no phrases, pass the driver and are sent to every task.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    parts = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes
    words = saved(texts.mapInArrow(count_words, "lang string, word string, n long")
                  .groupBy("lang", "word").agg(F.sum("n").alias("f"))
                  .filter((F.col("f") >= least) | (F.col("word") == "")), "words")
    frequent = words.filter("word <> ''")
    table = frequent.toArrow().sort_by([("f", "descending"), ("word", "ascending")])
    keys = word_keys(table)
    order = np.argsort(keys)
    counts = frequent.select("lang", F.col("word").alias("phrase"), F.lit(1).alias("n_words"), "f")
    if len(keys):
        runs = texts.mapInArrow(sorted_runs(keys[order], order + 1, longest, parts, room), "part long, windows binary, counts binary")
        counts = counts.unionByName(saved(
            runs.groupBy("part").applyInArrow(merged_runs(table.select(["lang", "word"]), longest, least),
                                              "lang string, phrase string, n_words int, f long"), "phrases"))
    return counts, words.filter("word = ''").select("lang", F.col("f").alias("n"))


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The best ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase of 2 to ``longest`` words that occurs a times is cut in two parts, which occur
    l and r times among n words; it scores floor(1000 * a * n / (l * r)) at its lowest-scoring
    cut.  A phrase that never occurs outside a longer one is left out.
    """
    counts, total = phrase_counts(docs, least, longest)
    words = F.split("phrase", " ")
    phrases = counts.filter("n_words > 1").select("lang", "phrase", "n_words", F.col("f").alias("a"), words.alias("_words"))

    def part(start: F.Column, size: F.Column) -> F.Column:
        return F.array_join(F.slice("_words", start, size), " ")
    size, cut = F.col("n_words"), F.col("k")
    inside = (phrases.filter("n_words > 2")
              .select("lang", F.explode(F.array(part(F.lit(1), size - 1), part(F.lit(2), size - 1))).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("_longer")))
    free = (phrases.join(inside, ["lang", "phrase"], "left")
            .filter(F.coalesce(F.col("_longer") < F.col("a"), F.lit(True))).drop("_longer"))
    parts = (free.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
             .withColumns({"_first": part(F.lit(1), cut), "_rest": part(cut + 1, size - cut)}))
    first, rest = [counts.select("lang", F.col("phrase").alias(name), F.col("f").alias(f))
                   for name, f in (("_first", "l"), ("_rest", "r"))]
    # 37 and 38 digits hold these products exactly.
    score = F.expr("cast(1000 * a as decimal(19, 0)) * cast(n as decimal(18, 0)) "
                   "div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    scored = (parts.join(first, ["lang", "_first"]).join(rest, ["lang", "_rest"]).join(total, "lang")
              .groupBy("lang", "phrase", "a", "n")
              .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("_cut")))
    best = Window.partitionBy("lang").orderBy(F.desc("_cut.score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(best).cast("long")).filter(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "_cut.l", "_cut.r", "n", "_cut.score"))
