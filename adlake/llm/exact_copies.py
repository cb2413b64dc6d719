"""Find documents whose whole texts are identical and keep one of each group.

Copies are combined in three stages: within each input partition (Spark's partial
aggregation), then per digest and salt, then per digest over the salts' winners.  The
whole text is part of the key at each stage, so texts are compared in full and the
digest only spreads them.  A text that makes up a third of the corpus is spread over
``salts`` tasks and reaches the last stage as at most that many rows.

A null text counts as empty.  Rows that repeat a document ID with the same text are one
document: ``copy_groups`` gives each of them the same verdict, ``drop_copies`` keeps one.
Empty tables give empty results; other columns are neither read nor needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _text() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def _digest() -> Column:
    return F.sha2(_text().cast("binary"), 256)


def largest_ids(docs: DataFrame, salts: int = 16) -> DataFrame:
    """Per distinct text: its SHA-256, a second hash, the largest doc_id and the row count."""
    rows = docs.select("doc_id", _text().alias("text"), _digest().alias("text_sha256"),
                       F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"))
    salted = (rows.groupBy("text_sha256", "salt", "text")
              .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("n")))
    return (salted.groupBy("text_sha256", "text")
            .agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
            .select("text_sha256", F.xxhash64("text").alias("text_hash"), "keep_id", "group_size"))


def copy_groups(docs: DataFrame, salts: int = 16) -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256.

    Rows find their group by SHA-256 and a second 64-bit hash of the text.
    """
    rows = docs.select("doc_id", _digest().alias("text_sha256"), F.xxhash64(_text()).alias("text_hash"))
    return (rows.join(largest_ids(docs, salts), ["text_sha256", "text_hash"])
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame, salts: int = 16) -> DataFrame:
    """The documents with one row left of each group of equal texts, all columns unchanged.

    The row with the largest doc_id travels through both stages with its text, so texts
    are shuffled twice and nothing is joined back.
    """
    others = {c: f"c{i}" for i, c in enumerate(docs.columns) if c != "text"}
    rows = docs.select(
        _digest().alias("digest"), F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"), _text().alias("text"),
        F.struct("doc_id").alias("order"),
        F.struct(F.col("text").isNull().alias("no_text"), *[F.col(f"`{c}`").alias(place) for c, place in others.items()]).alias("row"))
    last = [F.max("order").alias("order"), F.max_by("row", "order").alias("row")]
    kept = rows.groupBy("digest", "salt", "text").agg(*last).groupBy("digest", "text").agg(*last)
    return kept.select(*[F.col(f"row.{others[c]}").alias(c) if c in others else F.when(~F.col("row.no_text"), F.col("text")).alias(c)
                         for c in docs.columns])
