"""Spread documents over shards evenly by balanced label propagation.

Documents with the same text are linked and form a group.  Every document starts with a
seeded shard as its label.  In each round the groups that are still spread out move towards
the shard that most of their documents name, if it has room for the whole group, or else
towards another one that has.  A shard takes them in up to its quota.  Only groups that
have settled use up room: all other documents count as departed, since they fill whatever is left
over.  Large groups move first.  The rounds end when no group that is spread out fits into
a shard, so that no further move would bring linked documents together.

A text with more copies than a shard has rows is cut into groups that fill a shard each.
The few groups left after the last round, fewer than there are shards, and the documents
without links then fill every shard to its quota: shard sizes differ by at most one row.

Null texts count as empty.  Repeated rows are placed one by one.  An empty table gives no rows.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlake.llm.rows import running_total, saved, seeded

#: While groups above this part of a shard are left, only those above half of the largest one move.
LARGE = 64


def _lookup(values: list, at: Column) -> Column:
    """``values[at]`` for a list with one entry per shard."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), (at + 1).cast("int"))


def _shard_at(ends: list[int], place: Column) -> Column:
    """The shard whose stretch of a line, up to its entry in ``ends``, has ``place``."""
    return F.size(F.filter(F.array(*[F.lit(e) for e in ends]), lambda end: end <= place))


def linked_groups(nodes: DataFrame, shards: int, quota: int) -> DataFrame:
    """Groups to keep together: hub, piece, first, copies, and the shards their documents name.

    ``votes`` lists these shards, the most frequent first.  A hub with over ``quota``
    documents gives several pieces, each starting at its row ``first``.
    """
    votes = nodes.groupBy("hub", F.pmod("order", F.lit(shards)).cast("int").alias("shard")).agg(F.count(F.lit(1)).alias("n"))
    ranked = F.sort_array(F.collect_list(F.struct("n", F.xxhash64("hub", "shard"), "shard")), asc=False)
    return (votes.groupBy("hub").agg(F.sum("n").alias("all"), ranked["shard"].alias("votes")).filter("all > 1")
            .select("hub", "all", "votes", F.posexplode(F.sequence(F.lit(0).cast("long"), F.col("all") - 1, F.lit(quota).cast("long")))
                    .alias("piece", "first"))
            .select("hub", "piece", "first", F.least(F.lit(quota), F.col("all") - F.col("first")).alias("copies"), "votes"))


def _choice(room: list[int], turn: int) -> Column:
    """The shard a group moves towards: one that its documents name, or else any, with room for all of it."""
    def fits(shard: Column) -> Column:
        return _lookup(room, shard) >= F.col("copies")
    named = F.filter("votes", fits)
    ticket = seeded(F.struct("hub", "piece"), turn)
    by_room = _shard_at(list(accumulate(room)), F.pmod(ticket, F.lit(max(1, sum(room)))))
    others = F.filter(F.sequence(F.lit(0), F.lit(len(room) - 1)), fits)
    return (F.when(F.size(named) > 0, F.get(named, F.pmod(F.col("piece"), F.size(named)).cast("int")))
            .when(fits(by_room), by_room)
            .otherwise(F.get(others, F.pmod(ticket, F.size(others)).cast("int"))))


def propagate(groups: DataFrame, quotas: list[int]) -> tuple[DataFrame, DataFrame, list[int]]:
    """Move groups in rounds: those settled in a ``shard``, those that fit nowhere, and the room left."""
    room, settled, turn = list(quotas), [], 0
    open_ = saved(groups.withColumns({"shard": F.lit(None).cast("int"), "settled": F.lit(False)}), "sharding-groups")
    columns = open_.columns
    while True:
        fitting = F.col("copies") <= max(room)
        largest = open_.filter(fitting).agg(F.max("copies")).first()[0]
        if not largest:
            return reduce(DataFrame.unionByName, settled, open_.filter("settled")), open_, room
        moving = fitting & (F.col("copies") > (largest // 2 if largest * LARGE > max(quotas) else 0))
        turn += 1
        size_class = F.lit(511) - F.floor(8 * F.log2("copies"))  # 9 bits; larger groups queue first
        queue = (open_.filter(moving).withColumn("shard", _choice(room, turn))
                 .withColumn("order", F.shiftleft(size_class, 53) + F.shiftright(seeded(F.col("hub"), turn), 9)))
        after = saved(running_total(queue, "shard", "order", "copies", "hub", bits=16)
                      .withColumn("settled", F.col("before") + F.col("copies") <= _lookup(room, F.col("shard")))
                      .select(*columns).unionByName(open_.filter(~moving)), "sharding-round")
        for row in after.filter("settled").groupBy("shard").agg(F.sum("copies").alias("n")).collect():  # one row per shard
            room[row["shard"]] -= row["n"]
        settled.append(after.filter("settled"))
        open_ = after.filter("not settled")


def assign_shards(docs: DataFrame, shards: int = 40, seed: int = 29) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard, slot.

    ``size`` is the text's UTF-8 bytes plus 16; slots run from 0 without gaps in each shard.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    nodes = saved(docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                              F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("hub"))
                  .withColumns({"order": seeded(F.col("doc_id"), seed), "one": F.lit(1)}), "sharding-nodes")
    n = nodes.count()
    quotas = [n // shards + (s < n % shards) for s in range(shards)]
    quota = max(1, n // shards)
    settled, left, room = propagate(linked_groups(nodes, shards, quota), quotas)

    # Rows of texts above a quota, and of groups that fit nowhere, are told apart by their place in the text.
    # Both are fewer than two a shard.
    line = running_total(left.withColumns({"all": F.lit(0), "order": seeded(F.col("hub"), seed)}), "all", "order", "copies", "hub")
    pieces = saved(line.select("hub", "first", "copies", "shard", F.col("before").alias("at"))
                   .withColumn("shard", F.lit(None).cast("int"))
                   .unionByName(settled.join(F.broadcast(settled.filter("piece > 0").unionByName(left).select("hub").distinct()), "hub", "left_semi")
                                .select("hub", "first", "copies", "shard", F.lit(0).cast("long").alias("at"))), "sharding-pieces")
    in_pieces = F.broadcast(pieces.select("hub").distinct())
    columns = ["doc_id", "size", "text_crc32", "order", "one", "shard", "place"]
    traced = (running_total(nodes.join(in_pieces, "hub", "left_semi"), "hub", "order", "one", "doc_id")
              .join(F.broadcast(pieces), "hub").filter("before >= first and before < first + copies")
              .withColumn("place", F.when(F.col("shard").isNull(), F.col("at") + F.col("before") - F.col("first"))))
    others = (nodes.join(in_pieces, "hub", "left_anti").join(settled.select("hub", "shard"), "hub", "left")
              .withColumn("place", F.lit(None).cast("long")))
    rows = saved(traced.select(*columns).unionByName(others.select(*columns)), "sharding-placed")

    divided = left.agg(F.sum("copies")).first()[0] or 0
    ends = list(accumulate(room))
    starts, kept = [0, *ends[:-1]], [q - r for q, r in zip(quotas, room)]
    linked = (running_total(rows.filter("shard is not null"), "shard", "order", "one", "doc_id")
              .withColumnRenamed("before", "slot"))
    free = running_total(rows.filter("shard is null and place is null").withColumn("all", F.lit(0)),
                         "all", "order", "one", "doc_id", bits=16).withColumn("place", F.col("before") + divided)
    filling = (free.select(*columns).unionByName(rows.filter("place is not null"))
               .withColumn("shard", _shard_at(ends, F.col("place")))
               .withColumn("slot", F.col("place") - _lookup(starts, F.col("shard")) + _lookup(kept, F.col("shard"))))
    columns = ["doc_id", "size", "text_crc32", "shard", "slot"]
    return (linked.select(*columns).unionByName(filling.select(*columns))
            .withColumns({"shard": F.col("shard").cast("int"), "slot": F.col("slot").cast("long")}))
