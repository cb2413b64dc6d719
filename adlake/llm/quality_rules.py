"""Rules on a document's own text, and on the record of the host it came from.

Each document is tested by itself (too few words, too many repeated ones).  Failures are
then counted per host.  A beta prior fitted to all hosts' failure rates shrinks the rates
of hosts with few documents, and a host whose shrunk rate is above ``max_host_failures``
loses all of its documents.

Null and empty texts have no words and fail.  A null host is a host of its own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlake.llm.rows import beta_prior, saved

SYMBOLS = b"#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window occurring at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    total = covered = 0
    for i, window in enumerate(windows):
        if times[window] > 1:
            total += i + 3 - max(i, covered)
            covered = i + 3
    return total


def measure(text: bytes) -> tuple[int, int, int, int, int]:
    """The values of MEASURES for one UTF-8 text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(b"".join(words).decode()), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        measured = [measure(text.as_py() or b"") for text in batch.column("text")]
        columns = list(zip(*measured)) or [()] * len(MEASURES)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("host"), *[pa.array(c, pa.int64()) for c in columns]],
            names=["doc_id", "host", *MEASURES])


def host_rates(measured: DataFrame) -> DataFrame:
    """Per host: documents, failures, and the failure rate shrunk by a beta prior over all hosts."""
    hosts = measured.groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed"))
    mean, strength = beta_prior(hosts, "failed", "n")
    return hosts.withColumn("rate", (F.col("failed") + mean * strength) / (F.col("n") + strength))


def apply_rules(docs: DataFrame, host: str = "source", min_words: int = 50, max_repeat_share: float = 0.5,
                max_host_failures: float = 0.6) -> DataFrame:
    """One row per document: doc_id, host, MEASURES, base_failed, kept, host_rate.

    Repeated rows are judged one by one; an empty table gives no rows.
    """
    schema = ", ".join(["doc_id long, host string", *[f"{m} long" for m in MEASURES]])
    failed = ((F.col("n_words") < min_words)
              | (F.col("n_repeat_words") > max_repeat_share * F.col("n_words")))
    measured = saved(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(host).cast("string").alias("host"),
                                 F.col("text").cast("binary").alias("text"))
                     .mapInArrow(_measure_batches, schema).withColumn("base_failed", failed), "quality-rules")
    rates = host_rates(measured).select(F.col("host").alias("_host"), F.col("rate").alias("host_rate"))
    return (measured.join(rates, F.col("host").eqNullSafe(F.col("_host"))).drop("_host")
            .select(*measured.columns, (~F.col("base_failed") & (F.col("host_rate") <= max_host_failures)).alias("kept"), "host_rate"))
