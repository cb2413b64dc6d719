"""From raw documents to training tokens, one stage after another.

Each stage takes a session, the documents its predecessor kept and the folder of tables,
and returns a DataFrame; ``run`` writes each result and reads it back for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.llm.bpe import encode_documents
from adlake.llm.exact_copies import drop_copies
from adlake.llm.jobs import table, vocabulary_file
from adlake.llm.mixture import mix
from adlake.llm.near_duplicates import near_duplicate_groups
from adlake.llm.quality_classifier import classify
from adlake.llm.rows import saved


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose doc_id is in ``ids``, all columns unchanged."""
    chosen = ids.select(F.col("doc_id").alias("_chosen"))
    return docs.join(chosen, docs["doc_id"].eqNullSafe(chosen["_chosen"]), "left_semi")


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    return _only(docs, classify(docs, table(spark, tables_dir, "labels")).filter("kept"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest ID."""
    return _only(docs, near_duplicate_groups(docs).filter(F.col("doc_id").eqNullSafe(F.col("component_id"))))


def repeat_by_weight(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the weighted mix of sources takes them."""
    copies = mix(docs).filter("copies > 0").select(F.col("doc_id").alias("_id"), F.col("copies").alias("_copies"))
    taken = docs.join(copies.dropDuplicates(["_id"]), docs["doc_id"].eqNullSafe(copies["_id"]))
    row = F.struct(*[docs[f"`{c}`"] for c in docs.columns])
    return taken.select(F.explode(F.array_repeat(row, copies["_copies"].cast("int"))).alias("row")).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token IDs of every document, and the readable text they decode to."""
    return encode_documents(docs, vocabulary_file(), plain=True)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", keep_one_copy),
    ("n-gram Jaccard join", keep_one_near_copy),
    ("mixing sources", repeat_by_weight),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
