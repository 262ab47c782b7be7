"""Finding and removing passages of benchmark items in training documents.

Benchmark items become a hash set of word windows, which every task holds
while it scans whole documents. A hash hit counts only after the words
themselves are compared. A benchmark too large for one set is taken in blocks
of bounded size, one scan each; what a scan finds is stored before the next, so
that no task holds the windows of two blocks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.storage import stored
from lendlake.llm.text_arrays import ALNUM_WORDS, lower_ascii, span_hashes, text_slices, window_hashes, word_bounds
from lendlake.llm.text_columns import add_text_columns

WINDOW = 10
#: Bytes of benchmark text whose windows one scan holds in memory.
BLOCK_BYTES = 8 << 20

_FILTER_BITS = 20


class WindowSet:
    """The word windows of some benchmark items, by width and hash."""

    def __init__(self, items: list[tuple[str, str]], width: int):
        self.windows: dict[int, dict[int, dict[bytes, set[str]]]] = defaultdict(lambda: defaultdict(dict))
        texts = pa.array([text for _, text in items], pa.string())
        for lo, _, data, offsets in text_slices(texts):
            data = lower_ascii(data)
            starts, ends, owner = word_bounds(data, offsets, ALNUM_WORDS)
            hashes = span_hashes(data, starts, ends)
            first = np.searchsorted(owner, np.arange(len(offsets)))
            for k in range(len(offsets) - 1):
                a, b = first[k], first[k + 1]
                size = min(width, b - a)
                for i, h in enumerate(window_hashes(hashes[a:b], size).tolist() if size else []):
                    words = phrase(data, starts[a + i : a + i + size], ends[a + i : a + i + size])
                    self.windows[size][h].setdefault(words, set()).add(items[lo + k][0])
        self.windows = {size: dict(found) for size, found in self.windows.items()}
        self.filters = {}
        for size, found in self.windows.items():
            some = np.zeros(1 << _FILTER_BITS, bool)
            some[np.fromiter(found, np.uint64, len(found)) >> np.uint64(64 - _FILTER_BITS)] = True
            self.filters[size] = some

    def matches(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray) -> Iterator[tuple[int, int, set[str]]]:
        """(first word, end word, items) of every window that stands in one of the texts."""
        hashes = span_hashes(data, starts, ends)
        for size, found in self.windows.items():
            seen = window_hashes(hashes, size)
            maybe = np.flatnonzero(self.filters[size][seen >> np.uint64(64 - _FILTER_BITS)])
            maybe = maybe[owner[maybe] == owner[maybe + size - 1]]
            for i, h in zip(maybe.tolist(), seen[maybe].tolist()):
                if h in found and (items := found[h].get(phrase(data, starts[i : i + size], ends[i : i + size]))):
                    yield i, i + size, items


def phrase(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
    return b" ".join([data[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist())])


def benchmark_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[list[tuple[str, str]]]:
    """(item id as text, text) lists of bounded size; items without id or text are left out."""
    block, size = [], 0
    rows = benchmark.select(F.col("item_id").cast("string").alias("i"), F.col("text").alias("t")).where("i is not null and t is not null")
    for row in rows.toLocalIterator():
        block.append((row.i, row.t))
        size += len(row.t)
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def mark_contamination(docs: DataFrame, benchmark: DataFrame, column: str = "text", width: int = WINDOW, block_bytes: int = BLOCK_BYTES, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` and the matched ``items`` (ids as text, sorted).

    Words are runs of letters, digits and non-ASCII characters, compared with
    A-Z in lower case. A window is ``width`` consecutive words of an item; a
    shorter item is one window. NULL and empty texts have no words and no
    hits; an empty benchmark hits nothing; repeated rows get equal results.
    Columns of ``docs`` that have the name of a new one are replaced.
    """

    def scan(windows: WindowSet):
        def compute(texts: pa.Array) -> list:
            n_words, hits, items = [], [], []
            for lo, hi, data, offsets in text_slices(texts):
                data = lower_ascii(data)
                starts, ends, owner = word_bounds(data, offsets, ALNUM_WORDS)
                n_words.append(np.bincount(owner, minlength=hi - lo))
                found, spans = [set() for _ in range(hi - lo)], [[] for _ in range(hi - lo)]
                first = np.searchsorted(owner, np.arange(hi - lo + 1)).tolist()
                for a, b, names in windows.matches(data, starts, ends, owner):
                    k = int(owner[a])
                    found[k] |= names
                    spans[k].extend(range(a - first[k], b - first[k]))
                items += [sorted(x) for x in found]
                hits += [sorted(set(x)) for x in spans]
            return [pa.array(np.concatenate([np.zeros(0, np.int64), *n_words])), pa.array(hits, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))]

        return compute

    out, parts, blocks = docs, 0, benchmark_blocks(benchmark, block_bytes)
    block = next(blocks, [])
    while block is not None:
        following = next(blocks, None)
        fields = f"n_words bigint, _hit{parts} array<int>, _items{parts} array<string>"
        out = add_text_columns(out, column, fields, scan(WindowSet(block, width)), keep=keep_text or following is not None)
        out = out if following is None else stored(out, "marked")
        block, parts = following, parts + 1
    hit, items = [F.array_distinct(F.concat(*[F.col(f"_{name}{k}") for k in range(parts)])) for name in ("hit", "items")]
    return out.withColumn("n_hit", F.size(hit).cast("long")).withColumn("items", F.array_sort(items)).drop(*[f"_{name}{k}" for name in ("hit", "items") for k in range(parts)])


def remove_contamination(docs: DataFrame, benchmark: DataFrame, column: str = "text", width: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` without the passages that benchmark windows cover; all else stays, every row too.

    A passage goes from the first letter of its first word to the end of its
    last; NULL texts stay NULL. Columns keep their names and order. All blocks
    of the benchmark are sought in the original text, which is cut once.
    """

    def scan(windows: WindowSet, last: bool):
        def compute(rows: pa.StructArray) -> list:
            texts, gone = rows.field(0), rows.field(1).to_pylist()
            for lo, _, data, offsets in text_slices(texts):
                data = lower_ascii(data)
                starts, ends, owner = word_bounds(data, offsets, ALNUM_WORDS)
                for a, b, _ in windows.matches(data, starts, ends, owner):
                    k = int(owner[a])
                    spans, start, end = gone[lo + k], int(starts[a] - offsets[k]), int(ends[b - 1] - offsets[k])
                    if spans and spans[-2] <= start <= spans[-1]:
                        spans[-1] = max(spans[-1], end)
                    else:
                        spans += [start, end]
            if last:
                return [pa.array([_without(text.as_py(), spans) for text, spans in zip(texts, gone)], pa.string())]
            return [pa.StructArray.from_arrays([texts, pa.array(gone, pa.list_(pa.int32()))], names=["text", "gone"])]

        return compute

    # between the scans, the column holds the text and the first and end bytes of the passages found so far
    out = docs.withColumn(column, F.struct(F.col(f"`{column}`").alias("text"), F.array().cast("array<int>").alias("gone")))
    blocks = benchmark_blocks(benchmark, block_bytes)
    block = next(blocks, [])
    while block is not None:
        following = next(blocks, None)
        kind = "string" if following is None else "struct<text: string, gone: array<int>>"
        out = add_text_columns(out, column, f"`{column}` {kind}", scan(WindowSet(block, width), following is None))
        out = out if following is None else stored(out, "marked")
        block = following
    return out.select(*[F.col(f"`{c}`") for c in docs.columns])


def _without(text: str | None, spans: list[int]) -> str | None:
    """``text`` without the bytes between each first and end in ``spans``."""
    if not spans:
        return text
    data = np.frombuffer(text.encode(), np.uint8)
    keep = np.ones(len(data), bool)
    for start, end in zip(spans[::2], spans[1::2]):
        keep[start:end] = False
    return data[keep].tobytes().decode()


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words inside benchmark windows, and the digest of the items they come from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    marked = mark_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), keep_text=False)
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
