"""Quality scores from document statistics: random Fourier features, ridge regression, isotonic calibration."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.document_stats import COUNTS, shares, with_counts
from lendlake.llm.labelled import fold, isotonic
from lendlake.llm.storage import stored

FEATURES = 256
#: Inverse width of the Gaussian kernel on standardised statistics.
GAMMA = 0.15
RIDGE = 1e-3
#: Tasks that sum the normal equations, and groups of like scores that calibration pools.
SUM_TASKS = 24
SCORE_GROUPS = 500
SEED = 17


def _statistics(batch: pa.RecordBatch) -> np.ndarray:
    return shares({c: batch.column(c).to_numpy(zero_copy_only=False) for c in COUNTS})


class QualityModel:
    """Scores statistics between 0 and 1; higher means that label 1 is likelier."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray):
        draw = np.random.default_rng(SEED)
        self.mean, self.scale = mean, scale
        self.directions = draw.normal(0, np.sqrt(2 * GAMMA), (len(mean), FEATURES))
        self.phases = draw.uniform(0, 2 * np.pi, FEATURES)
        self.weights = np.zeros(FEATURES + 1)
        self.knots = np.array([0.0, 1.0])
        self.levels = np.array([0.5, 0.5])

    def features(self, x: np.ndarray) -> np.ndarray:
        """cos(w x + b): their products approximate a Gaussian kernel; the last column is constant."""
        z = np.clip((x - self.mean) / self.scale, -8, 8)
        return np.column_stack([np.cos(z @ self.directions + self.phases) * np.sqrt(2 / FEATURES), np.ones(len(x))])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.features(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(x), self.knots, self.levels)


def _sums(rows: DataFrame, vectors, size: int) -> np.ndarray:
    """The sum over all rows of what ``vectors`` returns for a batch.

    Every task reduces its rows to one vector; ``SUM_TASKS`` tasks add these up, so
    that the number of vectors that reach the driver doesn't grow with the input.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                total += vectors(batch)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for part in batch.column(1):
                total += np.frombuffer(part.as_buffer())
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["sums"])

    # in the order of the tasks, so that a repeated run adds up to the same digits
    parts = rows.mapInArrow(run, "sums binary").select(F.spark_partition_id().alias("task"), "sums")
    total = np.zeros(size)
    for row in parts.repartition(SUM_TASKS, "task").sortWithinPartitions("task").mapInArrow(add, "sums binary").collect():
        total += np.frombuffer(row.sums)
    return total


def fit_quality(rows: DataFrame) -> QualityModel:
    """Fit on all ``rows``: the columns of ``COUNTS``, ``label`` (0 or 1) and ``calibrate`` (boolean).

    Rows to calibrate set the levels of the scores, the others the weights.
    Without rows of one kind every score is the share of label 1, or 0.5.
    """
    d = len(shares({c: np.zeros(1) for c in COUNTS})[0])

    def moments(batch):
        x = _statistics(batch)
        return np.concatenate([[len(x)], x.sum(0), (x * x).sum(0)])

    n, *sums = _sums(rows, moments, 2 * d + 1)
    mean = np.array(sums[:d]) / max(n, 1)
    model = QualityModel(mean, np.sqrt(np.maximum(np.array(sums[d:]) / max(n, 1) - mean**2, 1e-6)))
    k = FEATURES + 1

    def equations(batch):
        f, y = model.features(_statistics(batch)), batch.column("label").to_numpy(zero_copy_only=False).astype(float)
        return np.concatenate([(f.T @ f).ravel(), f.T @ y, [len(f)]])

    total = _sums(rows.where("not calibrate"), equations, k * k + k + 1)
    if total[-1]:
        gram = total[: k * k].reshape(k, k)
        gram[np.arange(k - 1), np.arange(k - 1)] += RIDGE * total[-1]
        model.weights = np.linalg.solve(gram, total[k * k : -1])
    edges = np.linspace(-0.5, 1.5, SCORE_GROUPS - 1)

    def levels(batch):
        raw, y = model.raw(_statistics(batch)), batch.column("label").to_numpy(zero_copy_only=False)
        at = np.searchsorted(edges, raw)
        return np.concatenate([np.bincount(at, minlength=SCORE_GROUPS), np.bincount(at, y, SCORE_GROUPS), np.bincount(at, raw, SCORE_GROUPS)])

    totals, ones, raws = _sums(rows.where("calibrate"), levels, 3 * SCORE_GROUPS).reshape(3, -1)
    seen = totals > 0
    if seen.any():
        model.knots = raws[seen] / totals[seen]
        model.levels = isotonic(model.knots, ones[seen], totals[seen])
    return model


def score_quality(counts: DataFrame, model: QualityModel) -> DataFrame:
    """``counts`` with the columns of ``COUNTS`` replaced by ``score``."""
    kept = [c for c in counts.columns if c not in [*COUNTS, "score"]]
    schema = counts.select(*kept).schema.add("score", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(model.score(_statistics(batch)))], names=schema.names)

    return counts.mapInArrow(run, schema)


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones outside the held-out fifth."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    counts = stored(with_counts(docs), "quality-counts")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null").select("doc_id", F.col("quality").alias("label"))
    rows = counts.withColumn("_fold", fold("doc_id", 5)).where("_fold > 0").join(labels, "doc_id").withColumn("calibrate", F.col("_fold") == 1)
    scored = score_quality(counts, fit_quality(stored(rows, "quality-rows")))
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
