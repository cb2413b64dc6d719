"""The tree of shared conversation beginnings, and what it saves to process them once.

Every distinct sequence of first turns is a node; the empty beginning is the root.  A
conversation's turns are hashed one after another, so each beginning has a 128-bit digest.
Most beginnings belong to one conversation only.  A count-min sketch of all digests finds
them: its estimate is never too low, so an estimate of one proves that a beginning is
unique.  The nodes of such tails follow from the conversation alone.  Only beginnings that
may be shared, and the two ends of each tail, are shuffled and grouped exactly.

Sums over subtrees need no walk through the tree.  Each node belongs to its smallest
conversation; running sums along every conversation, added up per node, then count each
node below once.

A null role or text counts as empty.  Turns with equal numbers are ordered by role and
text, and repeated rows are turns of their own.  One conversation is a chain and is hashed
by one task, in a stream; so are the IDs of all conversations that end in one node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlake.llm.rows import saved
from adlake.llm.spans import bitmap, has_bit

WIDTH = 1 << 20  # buckets in each row of the sketch
ROWS = 4

PREFIX_SCHEMA = "conv_id long, depth long, high long, low long, size long, ends boolean"
_PREFIX_NAMES = ["conv_id", "depth", "high", "low", "size", "ends"]


def digest_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each beginning of each conversation; turns arrive in order."""
    waiting: list | None = None  # the last row: it ends its conversation if another follows
    state = hashlib.sha256()
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            starts = row["start"]
            if starts and waiting and waiting[0] == row["conv_id"]:
                continue  # a conversation has one root, however often it is listed
            if starts:
                state, size, depth = hashlib.sha256(), 0, 0
            else:
                role, text = row["role"].encode(), row["text"].encode()
                state.update(b"%d %d " % (len(role), len(text)) + role + text)
                size, depth = len(text), waiting[1] + 1
            if waiting:
                out.append((*waiting, starts))
            high, low = np.frombuffer(state.digest()[:16], np.int64).tolist()
            waiting = [row["conv_id"], depth, high, low, size]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=_PREFIX_NAMES)
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*waiting, True)], names=_PREFIX_NAMES)


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    starts = conversations.select("conv_id", F.lit(True).alias("start"), F.lit(None).cast("long").alias("turn"),
                                  F.lit("").alias("role"), F.lit("").alias("text"))
    rows = turns.select("conv_id", F.lit(False).alias("start"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (starts.unionByName(rows).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.desc("start"), F.asc_nulls_first("turn"), "role", "text")
            .mapInArrow(digest_prefixes, PREFIX_SCHEMA))


def _buckets(high: Column, low: Column) -> Column:
    """A beginning's bucket in each row of the sketch."""
    return F.array(*[F.pmod(F.pmod(high, F.lit(WIDTH)) + i * F.pmod(low, F.lit(WIDTH)), F.lit(WIDTH)) + i * WIDTH
                     for i in range(ROWS)])


def screen(sketch: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add ``alone``: some bucket of the beginning counted nothing else, which proves it unique."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            high, low = [batch.column(c).to_numpy() % WIDTH for c in ("high", "low")]
            shared = np.ones(batch.num_rows, bool)
            for i in range(ROWS):
                shared &= has_bit(sketch, (high + i * low) % WIDTH + i * WIDTH)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(~shared)], names=[*_PREFIX_NAMES, "alone"])
    return run


def digest_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined conversation IDs; they arrive by node, ascending."""
    node, state = None, hashlib.sha256()
    for batch in batches:
        out = []
        for high, low, conv_id in zip(*[batch.column(c).to_pylist() for c in ("high", "low", "conv_id")]):
            if (high, low) == node:
                state.update(b",%d" % conv_id)
                continue
            if node:
                out.append((*node, state.hexdigest()))
            node, state = (high, low), hashlib.sha256(b"%d" % conv_id)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=["high", "low", "members"])
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*node, state.hexdigest())], names=["high", "low", "members"])


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the tree of conversation beginnings.

    ``turns`` has conv_id, turn, role and text; ``conversations`` lists the conv_ids if some
    have no turns.  Returned are conv_id, the smallest conversation that starts like this;
    depth, its number of turns; parent_conv_id; n_convs; n_children; n_leaves, the endings
    below; saved_tokens, the bytes of text below that need not be processed again; and
    ends_sha256, a digest of the conversations that end here.
    """
    listed = turns if conversations is None else conversations
    found = saved(prefixes(turns, listed.select("conv_id").distinct()), "prefixes")
    counts = found.select(F.explode(_buckets(F.col("high"), F.col("low"))).alias("bucket")).groupBy("bucket").count()
    sketch = bitmap(counts.filter("count > 1"), F.col("bucket"), ROWS * WIDTH)
    rows = found.mapInArrow(screen(sketch), f"{PREFIX_SCHEMA}, alone boolean")
    along = Window.partitionBy("conv_id").orderBy("depth")
    # What follows a unique beginning is unique too, whatever its own estimate.
    rows = saved(rows.withColumn("alone", F.max("alone").over(along))
                 .withColumn("tail", F.coalesce(F.lag("alone").over(along), F.lit(False))), "prefixes-screened")

    nobody = F.sha2(F.lit("").cast("binary"), 256)
    itself = F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    tails = rows.filter("tail").select(
        "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), one.alias("n_convs"),
        F.when(F.col("ends"), none).otherwise(one).alias("n_children"), one.alias("n_leaves"), none.alias("saved_tokens"),
        F.when(F.col("ends"), itself).otherwise(nobody).alias("ends_sha256"))

    node = ["high", "low"]
    rest = rows.filter("not tail")
    groups = (rest.filter("not alone").groupBy(*node)
              .agg(F.min("conv_id").alias("first"), F.count(F.lit(1)).alias("n_convs"), F.count_if("ends").alias("n_ends")))
    down = along.rowsBetween(0, Window.unboundedFollowing)
    known = (rest.join(groups, node, "left")
             .withColumns({"first": F.coalesce("first", "conv_id"), "n_convs": F.coalesce("n_convs", one)})
             .withColumn("own", F.col("first") == F.col("conv_id")))
    # A tail has one ending; other endings are those of nodes where all conversations end.
    leaf = F.col("own") & (F.col("alone") | (F.col("n_ends") == F.col("n_convs")))
    summed = known.select(
        *node, "depth", "first", "n_convs", F.lag("first").over(along).alias("parent"),
        F.when(F.col("alone"), F.when(F.col("ends"), none).otherwise(one))
        .otherwise(F.coalesce(F.lead("own").over(along).cast("long"), none)).alias("children"),
        F.sum(leaf.cast("long")).over(down).alias("leaves"),
        F.sum(F.when(F.col("own"), none).otherwise(F.col("size"))).over(down).alias("saved"))
    ending = rest.filter("ends").select(*node, "conv_id")
    members = (ending.repartition(*node).sortWithinPartitions(*node, "conv_id")
               .mapInArrow(digest_members, "high long, low long, members string"))
    nodes = (summed.groupBy(*node).agg(
        F.min("first").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent_conv_id"),
        F.min("n_convs").alias("n_convs"), F.sum("children").alias("n_children"), F.sum("leaves").alias("n_leaves"),
        F.sum("saved").alias("saved_tokens"))
        .join(members, node, "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                F.coalesce("members", nobody).alias("ends_sha256")))
    return nodes.unionByName(tails)
