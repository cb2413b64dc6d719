"""Rate documents by their own text and by the sites they come from.

A logistic model on a few measures of the text gives each document's evidence.  Sites
add what their other documents say: expected good documents are counted per path, host
and overall; each host's rate is shrunk towards the overall rate, and each path's rate
towards its host's, by beta priors whose strength comes from how much the rates really
differ.  A path with few documents thus says little more than its host.  A document's
posterior odds are its own evidence times its path's odds.

The model is fitted on at most ``max_labelled`` labelled documents, chosen by hash; all
documents are counted and rated.  Null and empty texts have neutral measures.  Null hosts
and paths are sites of their own.  Without labels of both kinds the text says nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlake.llm.rows import beta_prior, saved, seeded

MEASURES = ["length", "word_length", "capitals", "digits", "marks", "symbols", "new_words", "same_next", "short_words"]
_CAPITALS = bytes(range(65, 91))
_DIGITS = b"0123456789"
_MARKS = b"!?.,;:"
_SYMBOLS = b"#*$%&|<>=+~^_@\\/{}[]"


def measure(text: bytes) -> list[float]:
    """Shares and logarithms that tell running prose from junk, for one UTF-8 text."""
    words = text.split()
    if not words:
        return [0.0] * len(MEASURES)
    n, size = len(words), len(text)

    def share(chars: bytes) -> float:
        return (size - len(text.translate(None, chars))) / size
    same = sum(map(bytes.__eq__, words, words[1:]))
    return [np.log1p(n), np.log(size / n), share(_CAPITALS), share(_DIGITS), share(_MARKS), share(_SYMBOLS),
            np.log(len(set(words)) / n), same / n, sum(len(w) < 2 for w in words) / n]


def fit(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights (constant first) of a ridge logistic regression, by Newton's method."""
    if len(y) == 0 or y.min() == y.max():
        return np.zeros(x.shape[1] + 1)
    mean, scale = x.mean(0), x.std(0) + 1e-9
    z = np.column_stack([np.ones(len(x)), (x - mean) / scale])
    w, penalty = np.zeros(z.shape[1]), ridge * np.eye(z.shape[1])
    penalty[0, 0] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        step = np.linalg.solve(z.T @ (z * (p * (1 - p))[:, None]) + penalty, z.T @ (y - p) - penalty @ w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    slopes = w[1:] / scale
    return np.concatenate([[w[0] - slopes @ mean], slopes])


def measured(docs: DataFrame) -> DataFrame:
    """Replace ``text`` (binary) by ``x``, its measures; the other columns stay."""
    others = [f for f in docs.schema.fields if f.name != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = pa.array([measure(t.as_py() or b"") for t in batch.column("text")], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in others], x],
                                             names=[*[f.name for f in others], "x"])
    schema = ", ".join([*[f"{f.name} {f.dataType.simpleString()}" for f in others], "x array<double>"])
    return docs.mapInArrow(run, schema)


def train(docs: DataFrame, labels: DataFrame, max_labelled: int, seed: int = 5) -> tuple[np.ndarray, float]:
    """The text model's weights, and the share of good documents it was fitted to."""
    chosen = (labels.filter(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(seeded(F.col("doc_id"), seed), "doc_id").limit(max_labelled))
    rows = (measured(docs.select("doc_id", F.col("text").cast("binary").alias("text"))
                     .join(F.broadcast(chosen), "doc_id").select(F.col("quality").cast("int").alias("quality"), "text"))
            .limit(2 * max_labelled).collect())  # IDs may repeat
    x = np.array([r["x"] for r in rows], float).reshape(len(rows), len(MEASURES))
    y = np.array([r["quality"] > 0 for r in rows], float)
    return fit(x, y), (y.sum() + 1) / (len(y) + 2)


def _logit(p: Column) -> Column:
    return F.ln(p / (1 - p))


def site_rates(rated: DataFrame) -> DataFrame:
    """Add ``host_rate`` and ``path_rate``: the share of good documents expected among the
    other documents of a document's host and path, shrunk twice.

    ``rated`` has host, path and p, the chance that the document is good by its own text.
    """
    paths = rated.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.sum("p").alias("good"))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    overall, host_strength = beta_prior(hosts, "good", "n")
    _, path_strength = beta_prior(paths, "good", "n")
    hosts = hosts.select(F.col("host").alias("_name"), F.col("n").alias("_host_n"), F.col("good").alias("_host_good"))
    sites = (paths.join(hosts, F.col("host").eqNullSafe(F.col("_name")))
             .select(F.col("host").alias("_host"), F.col("path").alias("_path"), "_host_n", "_host_good",
                     F.col("n").alias("_path_n"), F.col("good").alias("_path_good")))

    def others(site: str, towards: Column, strength: float) -> Column:
        good = F.greatest(F.col(f"_{site}_good") - F.col("p"), F.lit(0.0))
        return (good + towards * strength) / (F.col(f"_{site}_n") - 1 + strength)
    return (rated.join(sites, F.col("host").eqNullSafe(F.col("_host")) & F.col("path").eqNullSafe(F.col("_path")))
            .withColumn("host_rate", others("host", F.lit(overall), host_strength))
            .withColumn("path_rate", others("path", F.col("host_rate"), path_strength))
            .select(*rated.columns, "host_rate", "path_rate"))


def classify(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang",
             max_labelled: int = 20_000, threshold: float = 0.25) -> DataFrame:
    """One row per document: doc_id, evidence, host_rate, path_rate, quality (probability), kept."""
    weights, base = train(docs, labels, max_labelled)
    evidence = F.lit(float(weights[0]))
    for i, w in enumerate(weights[1:]):
        evidence = evidence + F.col("x")[i] * float(w)
    odds = measured(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(host).cast("string").alias("host"),
                                F.col(path).cast("string").alias("path"), F.col("text").cast("binary").alias("text")))
    rated = saved(odds.select("doc_id", "host", "path", evidence.alias("evidence"))
                  .withColumn("p", 1 / (1 + F.exp(-F.col("evidence")))), "quality-evidence")
    bounded = F.greatest(F.least("path_rate", F.lit(1 - 1e-6)), F.lit(1e-6))
    total = F.col("evidence") + _logit(bounded) - float(np.log(base / (1 - base)))
    return (site_rates(rated).withColumn("quality", 1 / (1 + F.exp(-total)))
            .select("doc_id", "evidence", "host_rate", "path_rate", "quality",
                    (F.col("quality") >= threshold).alias("kept")))
