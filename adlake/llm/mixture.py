"""Mix sources to target weights by capped water-filling.

A budget of words is shared among sources by weight.  A source never gives more than
``max_epochs`` times its own words: what exceeds that is shared again among the others,
by weight, until no source is above its cap.  Each source then gives every document a
whole number of times, and some documents once more, chosen in a seeded order until the
target is met to within half a document.

A document's size is its number of words; null and empty texts have none.  Rows that
repeat a document ID count as documents of their own.  A null source is a source.  There
may be any number of sources: their sizes and targets stay in tables, and the driver sees
only sums over them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlake.llm.rows import WORD, running_total, saved, seeded


def numbered(sources: DataFrame) -> DataFrame:
    """Add ``source_no``: 0, 1, ... for sources by code point, null last.

    The sources are dealt to ranges first and each range is numbered by itself.
    """
    by_name = F.col("source").asc_nulls_last()
    ranged = saved(sources.repartitionByRange(by_name).withColumn("_part", F.spark_partition_id()), "mixture-sources")
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    starts = (ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
              .select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start")))
    place = F.row_number().over(Window.partitionBy("_part").orderBy(by_name))
    return (ranged.join(starts, "_part").withColumn("source_no", F.col("_start") + place - 1)
            .drop("_part", "_start"))


def fill_to_caps(sources: DataFrame, budget: float) -> DataFrame:
    """Add ``target``: each source's share of ``budget`` by ``weight``, none above its ``cap``.

    Every source is filled to the same level per unit of weight.  Those whose cap lies below
    the level are full; what they leave over raises the level, until no further one is full.
    Sources without a positive weight get nothing.
    """
    weight = F.when(F.col("weight") > 0, F.col("weight")).otherwise(0.0)
    level, full_before = 0.0, -1
    while True:
        full = (weight > 0) & (F.col("cap") <= weight * level)
        n, filled, open_weight = sources.agg(F.count_if(full), F.sum(F.when(full, F.col("cap"))),
                                             F.sum(F.when(~full, weight))).first()  # one row
        if n == full_before or not open_weight:
            return sources.withColumn("target", F.when(full, F.col("cap")).otherwise(weight * level))
        level, full_before = max(level, (budget - (filled or 0.0)) / open_weight), n


def mix(docs: DataFrame, weights: DataFrame | None = None, cycle: Sequence[float] = (3, 1, 2),
        budget_share: float = 1.5, max_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target, copies, taken.

    ``weights`` has rows (source, weight); sources that it lacks get nothing, and the weights
    of a repeated one add up.  Without it, the sources by code point, null last, weigh what
    ``cycle`` says in turn.  ``budget_share`` is the mix's size as a share of all words;
    ``copies`` says how often the document is taken.
    """
    sized = saved(docs.select("doc_id", F.col("source").cast("string").alias("source"),
                              F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
                  "mixture-sizes")
    sources = numbered(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    if weights is None:
        weight = F.element_at(F.array(*[F.lit(float(w)) for w in cycle]), (F.col("source_no") % len(cycle) + 1).cast("int"))
        sources = sources.withColumn("weight", weight)
    else:
        given = (weights.groupBy(F.col("source").cast("string").alias("_name"))
                 .agg(F.sum(F.col("weight").cast("double")).alias("weight")))
        sources = sources.join(given, F.col("source").eqNullSafe(F.col("_name")), "left").drop("_name")
    sources = saved(sources.withColumn("cap", F.col("source_size") * F.lit(float(max_epochs))), "mixture-weights")
    words = sources.agg(F.sum("source_size")).first()[0] or 0
    size, target = F.col("source_size"), F.col("target")
    whole = F.when(size > 0, F.floor(target / size)).otherwise(0)
    recipe = saved(fill_to_caps(sources, budget_share * words)
                   .select("source_no", F.col("source").alias("_name"), "source_size", "target", whole.alias("whole"),
                           (target - whole * size).alias("extra")), "mixture-recipe")
    rows = (sized.join(recipe, F.col("source").eqNullSafe(F.col("_name")))
            .drop("_name").withColumn("order", seeded(F.col("doc_id"), seed)))
    copies = F.col("whole") + (F.col("before") + F.col("size") / 2 <= F.col("extra")).cast("int")
    return (running_total(rows, "source_no", "order", "size", "doc_id")
            .withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(F.col("whole")).cast("int"))
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken")))
