"""Toxicity scores: a linear classifier on character n-grams scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.labelled import fold
from lendlake.llm.storage import stored
from lendlake.llm.text_arrays import lower_ascii, mix, text_slices
from lendlake.llm.text_columns import add_text_columns, lean

#: Lengths of the n-grams, in characters, and the number of hash buckets that they fall into.
LENGTHS = (4, 5, 6)
BUCKETS = 1 << 20
#: Labelled documents that the classifier is fitted on, at most.
TRAINING_ROWS = 10_000
#: N-grams that the classifier looks at: those that tell the classes apart best.
FEATURES = 1024
SMOOTHING = 1.0
SPARSITY, SHRINKAGE = 1e-4, 1e-4
STEPS = 400
REJECT = 0.3


def gram_buckets(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bucket, row) of all character n-grams of whole texts, A-Z in lower case, repeats included."""
    for lo, hi, data, offsets in text_slices(texts):
        begins = (data & 0xC0) != 0x80
        chars = np.frombuffer(lower_ascii(data).tobytes().decode("utf-8").encode("utf-32-le"), np.uint32).astype(np.uint64)
        counts = np.zeros(len(data) + 1, np.int64)
        np.cumsum(begins, out=counts[1:])
        ends = counts[offsets[1:]]
        owner = np.repeat(np.arange(hi - lo), np.diff(counts[offsets]))
        h, buckets, owners = np.zeros(len(chars), np.uint64), [], []
        for k in range(max(LENGTHS)):
            n = len(chars) - k
            if n <= 0:
                break
            h = h[:n] * np.uint64(0x100000001B3) + chars[k:]
            if k + 1 in LENGTHS:
                inside = np.arange(n) + k < ends[owner[:n]]
                buckets.append((mix(h + np.uint64(k))[inside] & np.uint64(BUCKETS - 1)).astype(np.int32))
                owners.append(owner[:n][inside])
        yield lo, hi, np.concatenate(buckets or [np.zeros(0, np.int32)]), np.concatenate(owners or [np.zeros(0, np.int64)])


def _presence(texts: pa.Array, column: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, rows, columns) of the chosen n-grams that each text has, each pair once."""
    for lo, hi, buckets, owner in gram_buckets(texts):
        chosen = column[buckets]
        pairs = np.unique(owner[chosen >= 0] * FEATURES + chosen[chosen >= 0])
        yield lo, hi, pairs // FEATURES, pairs % FEATURES


class ToxicityModel:
    def __init__(self, column: np.ndarray, weights: np.ndarray, bias: float):
        self.column, self.weights, self.bias = column, weights, bias

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for each text; empty and NULL texts get the score of a text without telling n-grams."""
        out = [np.zeros(0)]
        for lo, hi, rows, columns in _presence(texts, self.column):
            out.append(self.bias + np.bincount(rows, self.weights[columns], hi - lo))
        return 1 / (1 + np.exp(-np.clip(np.concatenate(out), -50, 50)))


def _gram_counts(rows: DataFrame) -> DataFrame:
    """bucket, and how many texts of either label have it; summed in each task before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            labels = batch.column(1).to_numpy(zero_copy_only=False)
            for lo, _, buckets, owner in gram_buckets(batch.column(0)):
                pairs = np.unique(owner * BUCKETS + buckets)
                for label in (0, 1):
                    counts[label] += np.bincount(pairs[labels[lo + pairs // BUCKETS] == label] % BUCKETS, minlength=BUCKETS)
        seen = np.flatnonzero(counts.sum(0))
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[0, seen]), pa.array(counts[1, seen])], names=["bucket", "clean", "toxic"])

    summed = rows.mapInArrow(lean(run), "bucket long, clean long, toxic long")
    return summed.groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias of least logistic loss with an L1 and an L2 penalty, by accelerated proximal steps."""
    n, k = x.shape
    rate = 1 / (0.25 * np.linalg.eigvalsh((x.T @ x).astype(float) / n)[-1] + 0.25 + SHRINKAGE)
    w, v, t = np.zeros(k + 1), np.zeros(k + 1), 1.0
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    w[k] = v[k] = np.log(share / (1 - share))
    for _ in range(STEPS):
        error = 1 / (1 + np.exp(-np.clip(x @ v[:k].astype(np.float32) + v[k], -50, 50))) - y
        step = v - rate * np.append(x.T @ error.astype(np.float32) / n + SHRINKAGE * v[:k], error.mean())
        step[:k] = np.sign(step[:k]) * np.maximum(np.abs(step[:k]) - rate * SPARSITY, 0)
        t_next = (1 + np.sqrt(1 + 4 * t * t)) / 2
        v = step + (t - 1) / t_next * (step - w)
        w, t = step, t_next
    return w[:k], float(w[k])


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on at most ``rows`` labelled documents, drawn by a hash of their id.

    ``labels`` has doc_id and label (0 or 1). Labels without a document and
    documents without a label are left out. Without any labelled document the
    model gives every text 0; with one label only, nearly that label.
    """
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)
    # stored, as it is read twice: the scan of all documents happens once
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label"), "toxicity-sample")
    counts = _gram_counts(sample).persist()
    clean, toxic = [x or 0 for x in counts.agg(F.sum("clean"), F.sum("toxic")).first()]
    # log-count ratio of each n-gram, and how surely it tells the classes apart
    ratio = F.log((F.col("toxic") + SMOOTHING) / (toxic + SMOOTHING)) - F.log((F.col("clean") + SMOOTHING) / (clean + SMOOTHING))
    best = counts.select("bucket", ratio.alias("ratio"), (F.abs(ratio) * F.sqrt(F.col("toxic") + F.col("clean") * toxic / max(clean, 1))).alias("force"))
    best = best.orderBy(F.desc("force"), "bucket").limit(FEATURES).collect()
    counts.unpersist()
    column = np.full(BUCKETS, -1, np.int32)
    column[[b.bucket for b in best]] = np.arange(len(best))
    ratios = np.zeros(FEATURES, np.float32)
    ratios[: len(best)] = [b.ratio for b in best]

    def compact(texts: pa.Array) -> list:
        out = []
        for lo, hi, found, columns in _presence(texts, column):
            edges = np.searchsorted(found, np.arange(hi - lo + 1))
            out += [columns[a:b].astype(np.int16).tobytes() for a, b in zip(edges, edges[1:])]
        return [pa.array(out, pa.binary())]

    table = add_text_columns(sample, "text", "grams binary", compact, keep=False).collect()
    if not table:
        return ToxicityModel(column, np.zeros(FEATURES), -50.0)
    x = np.zeros((len(table), FEATURES), np.float32)
    for i, row in enumerate(table):
        at = np.frombuffer(row.grams, np.int16)
        x[i, at] = ratios[at]
    weights, bias = _logistic(x, np.array([row.label for row in table], float))
    return ToxicityModel(column, weights * ratios, bias)


def with_toxicity(df: DataFrame, model: ToxicityModel, column: str = "text", into: str = "score", keep: bool = True) -> DataFrame:
    """``df`` with the score of each whole text, 0 to 1; repeated rows get equal scores."""
    return add_text_columns(df, column, f"`{into}` double", lambda texts: [pa.array(model.score(texts))], keep)


def toxicity_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The labels that may be learned from: all but those of the held-out quarter."""
    held_out = fold("doc_id", 4) == 2
    return spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null and doc_id is not null").where(~held_out).select("doc_id", F.col("toxic").alias("label"))


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; 0.3 and more counts as toxic."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored = with_toxicity(docs, fit_toxicity(docs, toxicity_labels(spark, folder)), keep=False)
    return scored.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= REJECT).cast("int").alias("predicted"))
