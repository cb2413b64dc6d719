"""Join documents whose word shingles overlap, and group what is linked.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold.
Two such sets must share a shingle among their rarest ones (the prefix), so documents
meet in the lists of their prefix shingles only.  Rarity is read from a fixed number of
counters over all documents.

A group of near copies shares its lists, and comparing all of its pairs would grow with
the square of its size.  So each list first compares its members with one hub, the member
that shares most of its prefix.  What is linked then needs no more comparisons among
itself.  Later rounds compare across groups only, first each member with its likeliest
partner, at last all pairs left.  Lengths, places in the prefix and a signature of shingle counts (the suffix
filter: sets that differ in many ranges of hashes cannot overlap enough) rule pairs out
before the full sets are compared.

Documents with equal sets count as one.  Null and empty texts have no shingles and link
with nothing.  Rows that repeat a document ID are linked if their texts are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlake.llm.components import components
from adlake.llm.rows import saved
from adlake.llm.shingles import Shingler

COUNTERS = 1 << 18
RANGES = 128  # of hashes, in a signature
Batches = Iterator[pa.RecordBatch]


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))


def shingle_counts(docs: DataFrame, width: int) -> np.ndarray:
    """How many documents have a shingle in each of COUNTERS ranges of hashes."""
    part = COUNTERS // 64

    def count(batches: Batches) -> Batches:
        total, shingler = np.zeros(COUNTERS, np.int64), Shingler(width)
        for batch in batches:
            seen = [s >> np.uint64(46) for s in shingler.sets(batch.column("text"))]
            if seen:
                total += np.bincount(np.concatenate(seen).astype(np.int64), minlength=COUNTERS)
        yield pa.RecordBatch.from_pydict({"part": pa.array(range(64), pa.int32()),
                                          "counts": [total[i * part:(i + 1) * part].tobytes() for i in range(64)]})

    def add(batches: Batches) -> Batches:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                totals[row["part"]] = totals.get(row["part"], 0) + np.frombuffer(row["counts"], np.int64)
        yield pa.RecordBatch.from_pydict({"part": pa.array(list(totals), pa.int32()),
                                          "counts": pa.array([c.tobytes() for c in totals.values()], pa.binary())})

    schema = "part int, counts binary"
    rows = _texts(docs).select("text").mapInArrow(count, schema).repartition(64, "part").mapInArrow(add, schema)
    found = {r["part"]: np.frombuffer(r["counts"], np.int64) for r in rows.collect()}  # COUNTERS numbers
    return np.concatenate([found.get(i, np.zeros(part, np.int64)) for i in range(64)])


def prefixes(docs: DataFrame, counts: np.ndarray, percent: int, width: int) -> DataFrame:
    """One row per document: doc_id, n_shingles, a digest of its set, its signature and prefix."""
    def run(batches: Batches) -> Batches:
        shingler = Shingler(width)
        for batch in batches:
            columns: list[list] = [[], [], [], [], []]
            for s in shingler.sets(batch.column("text")):
                n = len(s)
                keep = n - -(-percent * n // 100) + 1 if n else 0
                order = np.lexsort((s, counts[(s >> np.uint64(46)).astype(np.int64)]))[:keep]
                ranges = np.bincount(((s >> np.uint64(20)) % np.uint64(RANGES)).astype(np.int64), minlength=RANGES)
                digest = s.view(np.int64).sum() if n else 0
                other = (s * (s >> np.uint64(7) | np.uint64(1))).view(np.int64).sum() if n else 0
                for column, value in zip(columns, (n, int(digest), int(other), np.minimum(ranges, 255).astype(np.uint8).tobytes(),
                                                   s[order].view(np.int64))):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                 pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.binary()), pa.array(columns[4], pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "digest", "digest2", "signature", "prefix"])
    return _texts(docs).mapInArrow(run, "doc_id long, n_shingles long, digest long, digest2 long, "
                                        "signature binary, prefix array<long>")


def _pairs(first: np.ndarray, second: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.minimum(first, second)), pa.array(np.maximum(first, second))],
                                      names=["a", "b"])


def list_pairs(percent: int, step: str) -> Callable[[Batches], Batches]:
    """Pairs to compare from lists sorted by shingle.  ``step`` is "hub", "best" or "all"."""
    def possible(rows: dict[str, np.ndarray], i: int, others: np.ndarray) -> np.ndarray:
        """The most shingles that i can share with others, or -1 if those are too few to link.

        Bounds: the smaller set, what follows this shingle in both (it is the first shared
        one in some list), and how far the signatures are apart.
        """
        n, after, signature = rows["n"], rows["n"] - rows["place"], rows["signature"]
        apart = np.abs(signature[others] - signature[i]).sum(1, dtype=np.int64)
        both = n[others] + n[i]
        shared = np.minimum((both - apart) // 2, np.minimum(after[others], after[i]))
        return np.where(100 * shared >= percent * (both - shared), shared, -1)

    def of_list(rows: dict[str, np.ndarray]) -> Batches:
        node, group = rows["node"], rows["component"]
        if step == "hub":
            hub = np.lexsort((node, -rows["lists"]))[0]
            others = np.flatnonzero(np.arange(len(node)) != hub)
            others = others[possible(rows, hub, others) >= 0]
            yield _pairs(np.full(len(others), node[hub]), node[others])
            return
        names, sizes = np.unique(group, return_counts=True)
        main = names[sizes.argmax()]
        for i in np.flatnonzero(group != main):  # members of the largest group have met each other
            others = np.flatnonzero((group != group[i]) & ((group == main) | (node > node[i])))
            bound = possible(rows, i, others)
            others, bound = others[bound >= 0], bound[bound >= 0]
            if step == "best" and len(others):
                others = others[[bound.argmax()]]
            yield _pairs(np.full(len(others), node[i]), node[others])

    def run(batches: Batches) -> Batches:
        held = None
        for batch in batches:
            held = batch if held is None else pa.concat_batches([held, batch])
            tokens = held.column("token").to_numpy()
            last = int(np.searchsorted(tokens, tokens[-1])) if len(tokens) else 0
            if last:
                yield from lists(held.slice(0, last))
                held = held.slice(last)
        if held is not None and held.num_rows:
            yield from lists(held)

    def lists(batch: pa.RecordBatch) -> Batches:
        rows = {c: batch.column(c).to_numpy() for c in ("token", "place", "node", "n", "lists", "component")}
        rows["signature"] = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8).reshape(-1, RANGES).astype(np.int16)
        cuts = np.flatnonzero(np.diff(rows["token"])) + 1
        found = [p for a, b in zip([0, *cuts], [*cuts, len(rows["token"])]) if b - a > 1
                 for p in of_list({k: v[a:b] for k, v in rows.items()}) if p.num_rows]
        if found:
            table = pa.Table.from_batches(found).combine_chunks()
            yield from table.group_by(["a", "b"]).aggregate([]).to_batches()
    return run


def compare(pairs: DataFrame, texts: DataFrame, percent: int, width: int) -> DataFrame:
    """The pairs (a, b) whose sets reach the threshold.

    Texts are sent rather than their sets of hashes, which are larger.
    """
    def run(batches: Batches) -> Batches:
        shingler = Shingler(width)
        for batch in batches:
            keep = []
            for x, y in zip(shingler.sets(batch.column("text_a")), shingler.sets(batch.column("text_b"))):
                shared = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the smallest doc_id it is linked to)."""
    found = saved(prefixes(docs, shingle_counts(docs, width), percent, width), "near-prefixes")
    key = ["n_shingles", "digest", "digest2"]
    sets = (found.filter("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("node")))
    members = saved(found.select("doc_id", *key).join(sets, key, "left")
                    .select("doc_id", "n_shingles", F.coalesce("node", "doc_id").alias("node")), "near-members")
    one_each = (found.join(members.filter("doc_id = node").select("doc_id").distinct(), "doc_id", "left_semi")
                .dropDuplicates(["doc_id"]).withColumnRenamed("doc_id", "node"))
    met = F.count(F.lit(1)).over(Window.partitionBy("token"))
    lists = saved(one_each.select("node", F.posexplode("prefix").alias("place", "token"))
                  .withColumn("met", met).filter("met > 1"), "near-lists")
    nodes = saved(lists.groupBy("node").agg(F.count(F.lit(1)).alias("lists"))
                  .join(one_each.select("node", F.col("n_shingles").alias("n"), "signature"), "node"), "near-nodes")
    texts = saved(_texts(docs).withColumnRenamed("doc_id", "node").join(nodes.select("node"), "node", "left_semi")
                  .dropDuplicates(["node"]), "near-texts")
    links, groups = None, nodes.select("node", F.col("node").alias("component"))
    for step in ("hub", "best", "all"):
        # Two members of a list have met in the first step.
        placed = (lists if step == "hub" else lists.filter("met > 2")).join(groups, "node")
        mixed = (placed.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                 .filter("low < high").select("token"))
        pairs = (placed.join(mixed, "token").join(nodes, "node")
                 .select("token", "place", "node", "n", "lists", "component", "signature")
                 # By a hash of its own: the join's partitions may have been split where they were skewed.
                 .repartition(F.xxhash64("token")).sortWithinPartitions("token")
                 .mapInArrow(list_pairs(percent, step), "a long, b long").distinct())
        new = saved(compare(saved(pairs, f"near-pairs-{step}"), texts, percent, width), f"near-links-{step}")
        links = new if links is None else links.unionByName(new)
        groups = saved(nodes.select("node").join(components(links), "node", "left")
                       .select("node", F.coalesce("component", "node").alias("component")), "near-groups")
    return (members.join(groups, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id")))
