"""Language identification with a small bidirectional gated recurrent network over bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.llm.labelled import fold
from lendlake.llm.text_arrays import text_slices
from lendlake.llm.text_columns import add_text_columns

HIDDEN = 8
#: Bytes that the network reads in one go; texts are read whole, strip by strip.
STRIP = 96
#: Documents that the network is trained on, at most, and strips drawn from each.
TRAINING_ROWS = 2_000
STRIPS_PER_TEXT = 4
EPOCHS, BATCH, RATE = 4, 128, 0.01
UNKNOWN = "und"
SEED = 5


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class ByteTagger:
    """Labels every byte from what stands before and after it in its strip.

    Each direction is a gated recurrent layer: update gate z, reset gate r and
    candidate c, with h' = h + z (c - h). Byte 0 of the tables also pads strips.
    """

    def __init__(self, languages: list[str], seed: int = SEED):
        draw = np.random.default_rng(seed)
        self.languages, h, k = languages, HIDDEN, max(len(languages), 1)
        self.weights: dict[str, np.ndarray] = {}
        for side in "fb":
            for gate in "zrc":
                self.weights["x" + gate + side] = draw.normal(0, 0.5, (256, h)).astype(np.float32)
                self.weights["h" + gate + side] = draw.normal(0, h**-0.5, (h, h)).astype(np.float32)
            self.weights["out" + side] = draw.normal(0, (2 * h) ** -0.5, (h, k)).astype(np.float32)
        self.weights["bias"] = np.zeros(k, np.float32)

    def _run(self, strips: np.ndarray, side: str, scores: np.ndarray, trace: list | None = None) -> None:
        """Read strips (time, strip) in one direction and add what each state says to ``scores``."""
        x_z, x_r, x_c, h_z, h_r, h_c = (self.weights[k + gate + side] for k in "xh" for gate in "zrc")
        out, state = self.weights["out" + side], np.zeros((strips.shape[1], HIDDEN), np.float32)
        for t in range(len(strips)) if side == "f" else range(len(strips) - 1, -1, -1):
            byte = strips[t]
            z, r = _sigmoid(x_z[byte] + state @ h_z), _sigmoid(x_r[byte] + state @ h_r)
            c = np.tanh(x_c[byte] + (r * state) @ h_c)
            new = state + z * (c - state)
            if trace is not None:
                trace.append((t, state, z, r, c, new))
            state = new
            scores[t] += state @ out

    def probabilities(self, strips: np.ndarray, trace: dict | None = None) -> np.ndarray:
        """(time, strip, language) for strips given as (time, strip)."""
        strips = strips.astype(np.intp)
        p = np.empty((*strips.shape, len(self.weights["bias"])), np.float32)
        p[:] = self.weights["bias"]
        for side in "fb":
            self._run(strips, side, p, None if trace is None else trace.setdefault(side, []))
        np.exp(np.minimum(p, 60, out=p), out=p)
        p /= (p @ np.ones(p.shape[2], np.float32))[:, :, None]
        return p

    def _gradients(self, strips: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Backpropagation through time of the mean cross-entropy of all byte labels."""
        trace: dict = {}
        p = self.probabilities(strips, trace)
        live = (strips > 0)[:, :, None]
        error = ((p - np.eye(p.shape[2], dtype=np.float32)[labels]) * live / max(live.sum(), 1)).astype(np.float32)
        grad = {k: np.zeros_like(w) for k, w in self.weights.items()}
        grad["bias"] = error.sum((0, 1))
        for side in "fb":
            h_z, h_r, h_c = (self.weights["h" + gate + side] for gate in "zrc")
            carried = np.zeros((strips.shape[1], HIDDEN), np.float32)
            steps: dict[str, list[np.ndarray]] = {"z": [], "r": [], "c": []}
            for t, state, z, r, c, new in reversed(trace[side]):
                grad["out" + side] += new.T @ error[t]
                d = carried + error[t] @ self.weights["out" + side].T
                d_c = d * z * (1 - c * c)
                d_reset = d_c @ h_c.T
                d_z, d_r = d * (c - state) * z * (1 - z), d_reset * state * r * (1 - r)
                carried = d * (1 - z) + d_reset * r + d_z @ h_z.T + d_r @ h_r.T
                for gate, change, given in (("z", d_z, state), ("r", d_r, state), ("c", d_c, r * state)):
                    grad["h" + gate + side] += given.T @ change
                    steps[gate].append(change)
            read = np.concatenate([strips[t] for t, *_ in reversed(trace[side])])
            for gate, changes in steps.items():
                change = np.concatenate(changes)
                grad["x" + gate + side] = np.stack([np.bincount(read, change[:, j], 256) for j in range(HIDDEN)], axis=1).astype(np.float32)
        return grad

    def train(self, strips: np.ndarray, labels: np.ndarray, epochs: int = EPOCHS) -> None:
        """Adam steps on strips (strip, time) with one language number each."""
        draw = np.random.default_rng(SEED)
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        step = 0
        for epoch in range(epochs):
            order = draw.permutation(len(strips))
            for at in range(0, len(order), BATCH):
                rows, step = order[at : at + BATCH], step + 1
                for k, g in self._gradients(strips[rows].T, labels[rows]).items():
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.01 * (g * g - second[k])
                    rate = RATE / (1 + epoch)
                    self.weights[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Per text, the mean over all its bytes of the language probabilities; zeros for empty texts."""
        out = [np.zeros((0, len(self.languages)))]
        for lo, hi, data, offsets in text_slices(texts):
            owner, at = strip_starts(offsets)
            total = np.zeros((hi - lo, len(self.languages)))
            for k in range(0, len(at), 4096):
                strips = cut_strips(data, offsets, owner[k : k + 4096], at[k : k + 4096]).T
                p = (self.probabilities(strips) * (strips > 0)[:, :, None]).sum(0)
                for j in range(len(self.languages)):
                    total[:, j] += np.bincount(owner[k : k + 4096], p[:, j], hi - lo)
            out.append(total / np.maximum(total.sum(1, keepdims=True), 1e-9))
        return np.concatenate(out)


def strip_starts(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and first byte of all strips that cover the texts."""
    counts = -(-np.diff(offsets) // STRIP)
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, offsets[owner] + STRIP * (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts))


def cut_strips(data: np.ndarray, offsets: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The strips as rows; bytes past the end of a text are 0."""
    places = at[:, None] + np.arange(STRIP)
    return np.where(places < offsets[owner + 1][:, None], data[np.minimum(places, max(len(data) - 1, 0))], np.uint8(0)) if len(at) else np.zeros((0, STRIP), np.uint8)


def fit_languages(docs: DataFrame, rows: int = TRAINING_ROWS) -> ByteTagger:
    """Train on strips from at most ``rows`` documents with text and lang, drawn by a hash of their id.

    Half of them are drawn from all documents, which shows how common each language
    is, and half in equal shares from every language, so that rare ones are learned
    too. Of documents with a common id and language, one counts.
    """

    def strips(texts: pa.Array) -> list:
        out = []
        for _, hi, data, offsets in text_slices(texts):
            owner, at = strip_starts(offsets)
            counts = np.bincount(owner, minlength=len(offsets) - 1)
            first = np.cumsum(counts) - counts
            for k, n in enumerate(counts.tolist()):
                some = first[k] + np.unique(np.linspace(0, n - 1, min(n, STRIPS_PER_TEXT)).astype(int)) if n else np.zeros(0, int)
                out.append(cut_strips(data, offsets, owner[some], at[some]).tobytes())
        return [pa.array(out, pa.binary())]

    usable = docs.where("text is not null and text <> '' and lang is not null")
    ids = usable.select("doc_id", "lang").distinct()
    share = rows // 2 // max(usable.select("lang").distinct().count(), 1)
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    even = ids.withColumn("turn", turn).where(F.col("turn") <= share).drop("turn")
    chosen = even.union(ids.orderBy(F.xxhash64("doc_id"), "doc_id", "lang").limit(rows // 2)).distinct()
    drawn = add_text_columns(usable.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"]), "text", "strips binary", strips, keep=False)
    sample = drawn.groupBy("doc_id", "lang").agg(F.min("strips").alias("strips")).orderBy(F.xxhash64("doc_id"), "doc_id", "lang").collect()
    languages = sorted({r.lang for r in sample})
    model = ByteTagger(languages)
    if len(languages) > 1:
        parts = [np.frombuffer(r.strips, np.uint8).reshape(-1, STRIP) for r in sample]
        labels = np.repeat([languages.index(r.lang) for r in sample], [len(p) for p in parts])
        model.train(np.concatenate(parts), labels)
    return model


def with_language(df: DataFrame, model: ByteTagger, column: str = "text", keep: bool = True) -> DataFrame:
    """``df`` with ``lang_pred`` and ``score``, the pooled probability of that language.

    NULL, empty and letterless texts get ``und`` and 0, and so does every text
    when nothing could be learned.
    """

    def compute(texts: pa.Array) -> list:
        if not model.languages:
            return [pa.array([UNKNOWN] * len(texts), pa.string()), pa.array(np.zeros(len(texts)))]
        p = model.pooled(texts)
        return [pa.array(np.array([*model.languages], object)[p.argmax(1)], pa.string()), pa.array(p.max(1))]

    lettered = F.coalesce(F.col(f"`{column}`").rlike(r"\p{L}"), F.lit(False))
    out = add_text_columns(df.withColumn("_lettered", lettered), column, "lang_pred string, score double", compute, keep)
    return out.withColumn("lang_pred", F.when(F.col("_lettered"), F.col("lang_pred")).otherwise(UNKNOWN)).withColumn("score", F.when(F.col("_lettered"), F.col("score")).otherwise(0.0)).drop("_lettered")


def predict_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those outside the held-out fifth."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(fold("doc_id", 5) > 0))
    named = with_language(docs.select("doc_id", "text"), model, keep=False)
    return named.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")
