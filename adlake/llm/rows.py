"""Helpers that several corpus operations share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlake.session import work_dir

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps start from the files, so a lost executor costs at most one step, and the
    step's shuffle files are freed as soon as it is written.
    """
    spark, path = df.sparkSession, work_dir(df.sparkSession, purpose)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def seeded(key: Column, seed: int) -> Column:
    """A repeatable pseudo-random 62-bit number for ``key``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 2)


def running_total(rows: DataFrame, group: str, order: str, value: str, tie: str,
                  bits: int = 10) -> DataFrame:
    """Add ``before``: the sum of ``value`` over earlier rows of the same ``group``.

    ``order`` holds numbers from ``seeded``.  Each group is cut into 2**bits ranges of
    them; the ranges' totals are summed first and each range is then numbered by itself,
    so no task has to sort a whole group.  ``group`` must not be null.
    """
    ranged = rows.withColumn("_range", F.shiftright(F.col(order), 62 - bits))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy(group, "_range").agg(F.sum(value).alias("_sum"))
              .select(group, "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start")))
    inside = (Window.partitionBy(group, "_range").orderBy(order, tie)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (ranged.join(starts, [group, "_range"])
            .withColumn("before", F.col("_start") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .drop("_range", "_start"))


def beta_prior(groups: DataFrame, hits: str, size: str) -> tuple[float, float]:
    """Mean of the groups' rates, and how many rows a beta prior around it counts for.

    By moments: what the rates differ more than chance explains is real spread, and the
    wider it is, the less the prior counts.
    """
    rate = F.col(hits) / F.col(size)
    found = groups.agg(F.sum(hits) / F.sum(size), F.var_samp(rate), F.avg(1 / F.col(size))).first()  # one row
    mean, spread, inverse = (float(v) if v is not None else 0.0 for v in found)
    within = mean * (1 - mean)
    return mean, max(within / max(spread - within * inverse, 1e-6) - 1, 1.0)


def slices(batches: Iterator[pa.RecordBatch], size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``size`` bytes of text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(lengths, dtype=np.int64) // size)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(lengths)]):
            if end > start:
                yield batch.slice(start, end - start)
