"""Cut passages that an earlier document already has.

A byte goes if it lies in a string of ``length`` bytes that also starts in a document
with a smaller ID.  Comparing all strings of all documents would move far more than the
texts, so documents first exchange hashes.  The anchor of a string is the smallest hash
of the 24-byte strings in it, so equal strings have equal anchors, and neighbouring
strings mostly share one.  A passage is a stretch of strings with one anchor.  Each
document sends its anchors with a hash of their passages; they are dealt to parts by
value, and a part tells each document which of its passages

* an earlier document has whole: they go without being compared, however many documents
  have them;
* differ from other documents' passages around the same anchor, and are nobody's before.

Only the latter are sent as text.  A part sorts all strings in its passages like a suffix
array: by 8 bytes at first, then groups that are still tied by the rank of what follows,
which doubles the compared depth each time (Larsson and Sadakane's refinement).  Strings
that are tied at the full length are equal, and each group's smallest document keeps its
copy.

The number of parts follows the size of the corpus.  Texts are taken as UTF-8 bytes and
null as empty; cut texts may end inside a character, so they are returned as bytes.  An ID
names one text: rows that repeat it get the same result and never cut one another.
Different texts under one ID do not stop the job, but what is cut from one may be cut from the other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlake.llm.rows import saved, slices
from adlake.llm.shingles import mix
from adlake.llm.spans import SpanHasher

ANCHOR = 24
Batches = Iterator[pa.RecordBatch]

SPANS = "starts array<long>, ends array<long>"
PASSAGES = "passages array<struct<part: long, start: long, passage: binary>>"


def anchors(text: np.ndarray, length: int) -> np.ndarray:
    """For every string of ``length`` bytes in the text, its anchor."""
    if len(text) < length:
        return np.zeros(0, np.uint64)
    eight = np.ndarray(len(text) - 7, "<u8", text.tobytes(), strides=(1,)).copy()
    least = mix(eight[:-16] + mix(eight[8:-8] + mix(eight[16:])))
    span, reach = 1, length - ANCHOR + 1
    while 2 * span <= reach:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    return np.minimum(least[:len(least) - (reach - span)], least[reach - span:])


def passages(text: np.ndarray, length: int, hasher: SpanHasher) -> tuple[np.ndarray, ...]:
    """Anchors of the text's passages, their starts and ends, and hashes of their bytes."""
    keys = anchors(text, length)
    starts = _firsts(keys)
    ends = np.append(starts[1:], len(keys))[:len(starts)] + length - 1
    return keys[starts], starts, ends, hasher.hashes(text, starts, ends) if len(starts) else keys


def _firsts(*columns: np.ndarray) -> np.ndarray:
    """Positions where a stretch of equal values begins in sorted or grouped columns."""
    if not len(columns[0]):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate([[True], np.any([c[1:] != c[:-1] for c in columns], axis=0)]))


def _part(keys: np.ndarray, parts: int) -> np.ndarray:
    """Deal keys evenly; they are mixed first because anchors, being minima, are mostly small."""
    return (((mix(keys) >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)).astype(np.int64)


def _text(value: pa.Scalar) -> np.ndarray:
    return np.frombuffer(value.as_py() or b"", np.uint8)


def _lists(firsts: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Lists of ``values``, one from each position in ``firsts`` to the next."""
    return pa.ListArray.from_arrays(pa.array(np.append(firsts, len(values)), pa.int32()), pa.array(values.astype(np.int64)))


def _by_part(batches: Batches) -> Iterator[pa.Table]:
    """The rows of one part at a time; they arrive sorted by part."""
    part, held = None, []
    for batch in batches:
        dealt = batch.column("part").to_numpy()
        starts = _firsts(dealt)
        for start, end in zip(starts, np.append(starts[1:], len(dealt))):
            if held and dealt[start] != part:
                yield pa.Table.from_batches(held)
                held = []
            part = dealt[start]
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def _packed(part: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row for each part, with its values of every column as bytes."""
    order = np.argsort(part, kind="stable")
    part = part[order]
    starts = _firsts(part)
    ends = np.append(starts[1:], len(part))
    packed = [pa.array([c[order][s:e].tobytes() for s, e in zip(starts, ends)], pa.binary()) for c in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(part[starts]), *packed], names=["part", *columns])


def _unpacked(rows: pa.Table, **kinds: type) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(rows.column(name).to_pylist()), kind) for name, kind in kinds.items()]


def send_anchors(parts: int, length: int) -> Callable[[Batches], Batches]:
    """Anchors and passage hashes of many documents, in one row for each part."""
    def run(batches: Batches) -> Batches:
        hasher = SpanHasher()
        for batch in slices(batches):
            found = [passages(_text(t), length, hasher) for t in batch.column("text")]
            keys, hashes = (np.concatenate([f[k] for f in found]) for k in (0, 3))
            ids = np.repeat(batch.column("doc_id").to_numpy(), [len(f[0]) for f in found])
            yield _packed(_part(keys, parts), ids=ids, keys=keys.astype(np.uint32), hashes=hashes)
    return run


def shared_passages(blocks: int) -> Callable[[Batches], Batches]:
    """Hashes of passages that go whole and of those to compare, in one row for each block of documents."""
    def run(batches: Batches) -> Batches:
        for rows in _by_part(batches):
            ids, keys, hashes = _unpacked(rows, ids=np.int64, keys=np.uint32, hashes=np.uint64)
            order = np.lexsort((ids, hashes, keys))
            ids, keys, hashes = ids[order], keys[order], hashes[order]
            equal, around = _firsts(keys, hashes), _firsts(keys)
            earliest = np.repeat(ids[equal], np.diff(equal, append=len(ids)))
            several = np.minimum.reduceat(earliest, around) != np.maximum.reduceat(earliest, around)
            whole = ids > earliest
            told = np.flatnonzero(whole | np.repeat(several, np.diff(around, append=len(ids))))
            yield _packed(_part(ids[told].view(np.uint64), blocks), ids=ids[told], hashes=hashes[told], whole=whole[told])
    return run


def by_document(batches: Batches) -> Batches:
    """One row for each document of a block, with what all parts say about its passages."""
    for rows in _by_part(batches):
        ids, hashes, whole = _unpacked(rows, ids=np.int64, hashes=np.int64, whole=np.bool_)
        order = np.argsort(ids, kind="stable")
        ids, hashes, whole = ids[order], hashes[order], whole[order]
        docs, before = _firsts(ids), np.cumsum(whole) - whole  # earlier passages that go whole
        yield pa.RecordBatch.from_arrays([pa.array(ids[docs]), _lists(before[docs], hashes[whole]), _lists(docs - before[docs], hashes[~whole])],
                                         names=["doc_id", "whole", "compared"])


def place_passages(parts: int, length: int) -> Callable[[Batches], Batches]:
    """Turn passage hashes into spans that go whole, and into passages to compare."""
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.binary()), ("starts", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())),
                        ("passages", pa.list_(pa.struct([("part", pa.int64()), ("start", pa.int64()), ("passage", pa.binary())])))])

    def run(batches: Batches) -> Batches:
        hasher = SpanHasher()
        for batch in slices(batches):
            spans, sizes, sent = [], [], ([], [], [])
            for text, whole, compared in zip(*(batch.column(c) for c in ("text", "whole", "compared"))):
                data = _text(text)
                keys, starts, ends, hashes = passages(data, length, hasher)
                gone = np.isin(hashes.view(np.int64), whole.values.to_numpy())
                spans.append((starts[gone], ends[gone]))
                open_ = np.isin(hashes.view(np.int64), compared.values.to_numpy()) & ~gone
                raw = data.tobytes()
                sizes.append(int(open_.sum()))
                sent[0].append(_part(keys[open_], parts))
                sent[1].append(starts[open_])
                sent[2].extend(raw[s:e] for s, e in zip(starts[open_].tolist(), ends[open_].tolist()))
            firsts = np.cumsum([0, *[len(s) for s, _ in spans]])[:-1]
            rows = pa.StructArray.from_arrays([pa.array(np.concatenate(sent[0])), pa.array(np.concatenate(sent[1])),
                                               pa.array(sent[2], pa.binary())], ["part", "start", "passage"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text"), *[_lists(firsts, np.concatenate(s)) for s in zip(*spans)],
                 pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), rows)], schema=schema)
    return run


def suffix_ranks(text: bytes, length: int) -> np.ndarray:
    """Ranks of the text's positions by the ``length`` bytes from there; equal bytes tie."""
    n = len(text)
    key = np.ndarray(n, ">u8", text + bytes(8), strides=(1,)).astype(np.uint64)
    order = np.argsort(key)
    new = np.concatenate([[True], key[order][1:] != key[order][:-1]])
    rank = np.empty(n + length, np.int64)
    rank[n:] = -1
    depth, members, old = 8, order, np.zeros(n, np.int64)
    while True:
        # A tied group's rank is its first place; a subgroup's is moved by the members before it.
        starts = np.flatnonzero(new)
        group = np.flatnonzero(np.concatenate([[True], old[1:] != old[:-1]]))
        sizes = np.diff(starts, append=len(members))
        rank[members] = old + np.repeat(starts, sizes) - np.repeat(group, np.diff(group, append=len(members)))
        members = members[np.repeat(sizes > 1, sizes)]
        if depth == length or not len(members):
            return rank[:n]
        step = min(depth, length - depth)
        both = rank[members] * (n + 1) + rank[members + step] + 1  # sorts by rank, then by what follows
        by = np.argsort(both)
        members, both = members[by], both[by]
        old, new = both // (n + 1), np.concatenate([[True], both[1:] != both[:-1]])
        depth += step


def find_repeats(length: int) -> Callable[[Batches], Batches]:
    """For each document in a part, the stretches of its passages that earlier documents have."""
    def run(batches: Batches) -> Batches:
        for rows in _by_part(batches):
            texts = rows.column("passage").to_pylist()
            ids, start = rows.column("doc_id").to_numpy(), rows.column("start").to_numpy()
            sizes = np.array([len(t) for t in texts])
            rank = suffix_ranks(b"".join(texts), length)
            passage = np.repeat(np.arange(len(sizes)), sizes)
            inside = np.arange(len(rank)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            whole = np.flatnonzero(inside <= sizes[passage] - length)  # strings that end within their passage
            passage, inside, rank = passage[whole], inside[whole], rank[whole]
            first = np.full(len(texts) and int(rank.max()) + 1, np.iinfo(np.int64).max)
            np.minimum.at(first, rank, ids[passage])
            later = ids[passage] > first[rank]
            doc, at = ids[passage[later]], start[passage[later]] + inside[later]
            order = np.lexsort((at, doc))
            doc, at = doc[order], at[order]
            begins = _firsts(doc, at - np.arange(len(at)))  # neighbouring strings make one stretch
            last = np.append(begins[1:], len(at))[:len(begins)] - 1
            docs = _firsts(doc[begins])
            yield pa.RecordBatch.from_arrays([pa.array(doc[begins][docs]), _lists(docs, at[begins]), _lists(docs, at[last] + length)],
                                             names=["doc_id", "starts", "ends"])
    return run


def cut(batches: Batches) -> Batches:
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            text = np.frombuffer(row["text"], np.uint8)
            change = np.zeros(len(text) + 1, np.int64)
            np.add.at(change, np.minimum(np.array(row["starts"], np.int64), len(text)), 1)
            np.add.at(change, np.minimum(np.array(row["ends"], np.int64), len(text)), -1)
            gone = np.cumsum(change)[:-1] > 0
            kept = text[~gone].tobytes()
            rows.append({"doc_id": row["doc_id"], "n_removed": int(gone.sum()),
                         "n_spans": int((np.diff(gone.astype(np.int8), prepend=0) > 0).sum()),
                         "kept": kept, "kept_sha256": hashlib.sha256(kept).hexdigest()})
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
            [("doc_id", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary()), ("kept_sha256", pa.string())]))


def cut_repeats(docs: DataFrame, length: int = 50, part_bytes: int = 1 << 19) -> DataFrame:
    """The documents with something to cut: doc_id, n_removed, n_spans, kept (bytes), kept_sha256."""
    if length < 2 * ANCHOR:
        raise ValueError(f"length must be at least {2 * ANCHOR}")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).filter(
        F.col("doc_id").isNotNull() & (F.octet_length("text") >= length))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, anchor_parts = 1 + size // part_bytes, 1 + size // (16 * part_bytes)  # anchors take less room

    def by_part(rows: DataFrame) -> DataFrame:
        return rows.repartition("part").sortWithinPartitions("part")

    told = (by_part(texts.mapInArrow(send_anchors(anchor_parts, length), "part long, ids binary, keys binary, hashes binary"))
            .mapInArrow(shared_passages(anchor_parts), "part long, ids binary, hashes binary, whole binary"))
    shared = saved(by_part(told).mapInArrow(by_document, "doc_id long, whole array<long>, compared array<long>"), "repeats-shared")
    placed = saved(texts.join(shared, "doc_id")
                   .mapInArrow(place_passages(parts, length), f"doc_id long, text binary, {SPANS}, {PASSAGES}"), "repeats-placed")
    found = saved(by_part(placed.select("doc_id", F.inline("passages")))
                  .mapInArrow(find_repeats(length), f"doc_id long, {SPANS}"), "repeats-found")
    more = found.groupBy("doc_id").agg(*[F.flatten(F.collect_list(c)).alias(f"_{c}") for c in ("starts", "ends")])
    both = [F.concat(c, F.coalesce(f"_{c}", F.array().cast("array<long>"))).alias(c) for c in ("starts", "ends")]
    return (placed.select("doc_id", "text", "starts", "ends").join(more, "doc_id", "left").select("doc_id", "text", *both)
            .filter(F.size("starts") > 0)
            .mapInArrow(cut, "doc_id long, n_removed long, n_spans long, kept binary, kept_sha256 string"))


def repeat_report(docs: DataFrame, length: int = 50) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    removed = cut_repeats(docs, length).drop("kept").dropDuplicates(["doc_id"])
    return (docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("whole"))
            .join(removed, "doc_id", "left")
            .select("doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
                    F.coalesce("n_spans", F.lit(0)).alias("n_spans"), F.coalesce("kept_sha256", "whole").alias("kept_sha256")))
