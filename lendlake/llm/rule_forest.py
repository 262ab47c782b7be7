"""Quality rules backed by an isolation forest on the statistics that rules look at."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.document_stats import COUNTS, shares, with_counts
from lendlake.llm.storage import stored

TREES = 128
TREE_ROWS = 256
#: Share of documents labelled good that the threshold may turn away.
GOOD_LOSS = 0.01
SEED = 23
_LEVELS = 1000


def _usual_depth(n: np.ndarray) -> np.ndarray:
    """Mean depth of an unsuccessful search among n values, the yardstick of path lengths."""
    n = np.asarray(n, float)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / np.maximum(n, 1), np.where(n == 2, 1.0, 0.0))


class IsolationForest:
    """Random splits set unusual rows apart after few steps; scores near 1 are the most unusual."""

    def __init__(self, x: np.ndarray, trees: int = TREES, rows: int = TREE_ROWS, seed: int = SEED):
        draw = np.random.default_rng(seed)
        size = min(rows, len(x))
        self.depth = int(np.ceil(np.log2(max(size, 2))))
        nodes = 2 ** (self.depth + 1)
        self.column = np.full((trees, nodes), -1, np.int16)
        self.cut = np.zeros((trees, nodes))
        self.length = np.zeros((trees, nodes))
        self.scale = float(_usual_depth(np.array(max(size, 2))))
        for t in range(trees if len(x) else 0):
            left = [(1, 0, x[draw.choice(len(x), size, replace=False)])]
            while left:
                node, depth, part = left.pop()
                low, high = part.min(0), part.max(0)
                wide = np.flatnonzero(high > low)
                self.length[t, node] = depth + _usual_depth(np.array(len(part)))
                if depth < self.depth and len(wide):
                    c = draw.choice(wide)
                    self.column[t, node], self.cut[t, node] = c, draw.uniform(low[c], high[c])
                    below = part[:, c] <= self.cut[t, node]
                    if below.all() or not below.any():
                        self.column[t, node] = -1
                        continue
                    left += [(2 * node, depth + 1, part[below]), (2 * node + 1, depth + 1, part[~below])]

    def score(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for column, cut, length in zip(self.column, self.cut, self.length):
            node = np.ones(len(x), np.int64)
            for _ in range(self.depth):
                c = column[node]
                node = np.where(c >= 0, 2 * node + (x[rows, c] > cut[node]), node)
            total += length[node]
        return 2 ** (-total / len(self.column) / self.scale)


def rule_columns(counts: DataFrame) -> DataFrame:
    """``counts`` with ``base_failed``: fewer than 50 words, or more than half of them in repeated phrases."""
    return counts.withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))


def with_anomaly(counts: DataFrame, forest: IsolationForest) -> DataFrame:
    """``counts`` with the forest's score of each row in ``anomaly``."""
    kept = [c for c in counts.columns if c != "anomaly"]
    schema = counts.select(*kept).schema.add("anomaly", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = shares({c: batch.column(c).to_numpy(zero_copy_only=False) for c in COUNTS})
                yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(forest.score(x))], names=schema.names)

    return counts.mapInArrow(run, schema)


def fit_forest(counts: DataFrame, key: str = "doc_id") -> IsolationForest:
    """A forest grown on ``TREES * TREE_ROWS`` rows at most that pass the base rules, drawn by a hash of ``key``."""
    sample = counts.where("not base_failed").orderBy(F.xxhash64(key), key).limit(TREES * TREE_ROWS).select(*COUNTS).toArrow()
    return IsolationForest(shares({c: sample.column(c).to_numpy() for c in COUNTS}))


def anomaly_threshold(scored: DataFrame, labels: DataFrame, loss: float = GOOD_LOSS) -> float:
    """The score above which a document is turned away.

    Of all labelled rows that pass the base rules, the cut with the largest
    gap between the shares of bad and good rows above it is taken, among those
    that lose at most ``loss`` of the good ones. Without labels of both kinds
    nothing is turned away.
    """
    groups = (
        scored.where("not base_failed").join(labels, "doc_id").groupBy(F.floor(F.col("anomaly") * _LEVELS).alias("level"))
        .agg(F.sum("label").alias("good"), F.sum(1 - F.col("label")).alias("bad")).orderBy(F.desc("level")).collect()
    )
    good, bad = sum(g.good for g in groups), sum(g.bad for g in groups)
    best, threshold, above, caught = 0.0, 1.0, 0, 0
    for g in groups:
        above, caught = above + g.good, caught + g.bad
        if good and bad and above <= loss * good and caught / bad - above / good > best:
            best, threshold = caught / bad - above / good, g.level / _LEVELS
    return threshold


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics of every document and whether it is kept.

    A document stays if it passes the base rules and its statistics are no
    more unusual than the threshold calibrated on the labelled rows allows.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    counts = stored(rule_columns(with_counts(docs)), "rule-counts")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null").select("doc_id", F.col("quality").alias("label"))
    scored = with_anomaly(counts, fit_forest(counts))
    threshold = anomaly_threshold(scored, labels)
    return scored.select(
        "doc_id", *COUNTS[:5], "base_failed", (~F.col("base_failed") & (F.floor(F.col("anomaly") * _LEVELS) < threshold * _LEVELS)).alias("kept"), "anomaly"
    )
