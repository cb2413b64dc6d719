"""The corpus operations bound to a folder of tables.

Every function takes a session and a folder holding ``documents.parquet`` (doc_id, text,
lang, source, n_chars) and returns a DataFrame over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.llm.bpe import encode_documents
from adlake.llm.chat_template import conversation_digests, format_conversations
from adlake.llm.collocations import collocations
from adlake.llm.exact_copies import copy_groups
from adlake.llm.licences import find_licences
from adlake.llm.mixture import mix
from adlake.llm.near_duplicates import near_duplicate_groups
from adlake.llm.quality_classifier import classify
from adlake.llm.quality_rules import apply_rules
from adlake.llm.repeated_passages import repeat_report
from adlake.llm.sharding import assign_shards


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def vocabulary_file(folder: str | None = None) -> str:
    """The BPE vocabulary in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents dealt to 40 shards of equal row counts, copies of a text together."""
    return (assign_shards(table(spark, tables_dir, "documents"), shards=40)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return copy_groups(table(spark, tables_dir, "documents"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's tokens and of the text they decode to."""
    return (encode_documents(table(spark, tables_dir, "documents"), vocabulary_file())
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                    F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
                    F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")))


def host_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's rule measures and whether it is kept, given its host's record."""
    return apply_rules(table(spark, tables_dir, "documents")).drop("host")


def weighted_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a weighted mix of sources takes."""
    return (mix(table(spark, tables_dir, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken", "source", "copies"))


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that documents declare, with the best match's similarity."""
    return find_licences(table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality, from its text and its site, and whether it is kept."""
    return classify(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def formatted_conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of the turns and of the trained-on text, read back from formatted conversations."""
    return conversation_digests(format_conversations(conversations))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of near copies it belongs to."""
    return near_duplicate_groups(table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document earlier documents already have, and a digest of the rest."""
    return repeat_report(table(spark, tables_dir, "documents"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(table(spark, tables_dir, "documents"))
