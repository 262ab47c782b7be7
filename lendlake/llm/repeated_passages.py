"""Removal of byte passages that occur more than once in a corpus.

The places where ``WIDTH``-byte strings start are sorted only as deep as those
strings reach, most significant digit first, and a place leaves the sort as
soon as it is alone in its group: the groups left at the end are exactly the
repeated strings. The first digit is the content of an anchor that equal
strings choose alike, so whole runs of neighbouring strings take part as one
row. Runs that are equal as a whole are settled there; the others, at the
edges of copied passages, go on to the byte digits inside one task per anchor
group, or, for groups too large for a task, as counts of whole strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.anchors import prefix_sums, range_hashes, window_anchors
from lendlake.llm.storage import stored
from lendlake.llm.text_arrays import mix, text_slices
from lendlake.llm.text_columns import add_text_columns, lean

WIDTH = 200
GRAM = 40
#: Bytes that one pass of the sort inside a task compares.
DIGIT = 40
#: Runs with a common anchor that one task sorts together; larger groups are counted string by string.
GROUP_RUNS = 4096
#: Bytes of very long texts whose anchors are found at a time.
PIECE_BYTES = 1 << 22
_CHUNK_BYTES = 1 << 18


def _pieces(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, place in the text, bytes, offsets); very long texts come in pieces that overlap by a string less a byte."""
    for lo, _, data, offsets in text_slices(texts):
        if len(data) <= PIECE_BYTES:
            yield lo, 0, data, offsets
        else:
            for at in range(0, len(data) - WIDTH + 1, PIECE_BYTES):
                part = data[at : at + PIECE_BYTES + WIDTH - 1]
                yield lo, at, part, np.array([0, len(part)])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of (text_key, text): anchor and whole content (as hashes), place and number of strings of each run.

    Equal runs that follow each other, as in a text of one repeated letter, make
    up one row; ``times`` counts them.
    """
    for batch in batches:
        keys = batch.column(0).to_numpy()
        for lo, at, data, offsets in _pieces(batch.column(1)):
            sums = prefix_sums(data)
            anchor, first, count = window_anchors(data, offsets, WIDTH, GRAM, sums)
            if len(anchor):
                content = range_hashes(sums, anchor, anchor + GRAM)
                whole = mix(range_hashes(sums, first, first + count + WIDTH - 1) + count.astype(np.uint64))
                again = (content[1:] == content[:-1]) & (whole[1:] == whole[:-1]) & (first[1:] == first[:-1] + count[:-1])
                new = np.flatnonzero(np.append(True, ~again))
                times = np.diff(np.append(new, len(first)))
                content, whole, first, count = content[new], whole[new], first[new], count[new]
                owner = np.searchsorted(offsets, first, "right") - 1
                arrays = [content.view(np.int64), whole.view(np.int64), keys[lo + owner], first - offsets[owner] + at, count.astype(np.int32), times.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], names=["anchor", "whole", "text_key", "start", "strings", "times"])


def _packed(docs: DataFrame, column: str) -> DataFrame:
    """``docs`` with ``text_key`` and the compressed text in ``packed`` instead of the text, for a lighter shuffle."""

    def pack(texts: pa.Array) -> list:
        packer = zstandard.ZstdCompressor(level=1)
        return [pa.array([packer.compress(t.as_buffer()) if t.is_valid else None for t in texts], pa.binary())]

    return add_text_columns(docs.withColumn("text_key", F.xxhash64(column)), column, "packed binary", pack, keep=False)


def _unpack(packed: pa.Scalar) -> bytes:
    return zstandard.ZstdDecompressor().decompress(packed.as_buffer()) if packed.is_valid else b""


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of (text_key, packed, runs): one row with the bytes of each run."""
    for batch in batches:
        rows = []
        for key, packed, runs in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
            text = _unpack(packed)
            rows += [(r["anchor"], r["whole"], r["copies"], r["large"], key, r["start"], text[r["start"] : r["start"] + r["strings"] + WIDTH - 1]) for r in runs]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.binary()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["anchor", "whole", "copies", "large", "text_key", "start", "bytes"])


def _strings(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Running hashes over the bytes of all runs, and row and place of every string in them."""
    _, _, data, offsets = next(text_slices(column, 1 << 40))
    counts = np.diff(offsets) - WIDTH + 1
    row = np.repeat(np.arange(len(counts)), counts)
    return prefix_sums(data), row, offsets[row] + np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)


def _grouped(group: np.ndarray, digit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split groups by a digit; returns the members that are not alone and their new groups."""
    if not len(group):  # every string has left the sort already
        return np.zeros(0, np.int64), group
    key = mix(group * np.uint64(0x9E3779B97F4A7C15) + digit)
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    shared = np.append(same, False) | np.append(False, same)
    kept = np.sort(order[shared])
    return kept, key[kept]


def _sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of runs sorted by anchor: the repeated strings of those that occur once, as (text_key, start, strings)."""

    def sort(rows: pa.Table) -> pa.RecordBatch:
        anchor, whole, copies, keys, start = (rows.column(k).to_numpy() for k in ("anchor", "whole", "copies", "text_key", "start"))
        # equal texts bring the same run more than once
        _, one = np.unique(np.stack([anchor, whole]), axis=1, return_index=True)
        rows, anchor, copies, keys, start = rows.take(pa.array(one)), anchor[one], copies[one], keys[one], start[one]
        sums, row, place = _strings(rows.column("bytes").combine_chunks())
        left, group = np.arange(len(row)), anchor[row].view(np.uint64)
        for at in range(0, WIDTH, DIGIT):
            kept, group = _grouped(group, range_hashes(sums, place[left] + at, place[left] + min(at + DIGIT, WIDTH)))
            left = left[kept]
        left = left[copies[row[left]] == 1]
        first = np.flatnonzero(np.append(True, (left[1:] != left[:-1] + 1) | (row[left[1:]] != row[left[:-1]]))) if len(left) else left
        begin = np.searchsorted(row, row[left[first]])
        arrays = [keys[row[left[first]]], start[row[left[first]]] + left[first] - begin, np.diff(np.append(first, len(left))).astype(np.int32)]
        return pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], names=["text_key", "start", "strings"])

    held: pa.Table | None = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, rows]) if held is not None else rows
        while held.num_rows:
            anchor = held.column("anchor").to_numpy()
            edges = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1
            far = np.searchsorted(edges, _CHUNK_BYTES // WIDTH)
            if not len(edges) or far == len(edges) and held.num_rows < 2 * _CHUNK_BYTES // WIDTH:
                break
            edge = int(edges[min(far, len(edges) - 1)])
            yield sort(held.slice(0, edge))
            held = held.slice(edge)
    if held is not None and held.num_rows:
        yield sort(held)


def _single_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of runs: two hashes, copies and place of every string."""
    for batch in batches:
        for lo in range(0, batch.num_rows, 1024):
            part = batch.slice(lo, 1024)
            sums, row, place = _strings(part.column(6))
            half = WIDTH // 2
            begin = np.searchsorted(row, row)
            arrays = [
                range_hashes(sums, place, place + half).view(np.int64), range_hashes(sums, place + half, place + WIDTH).view(np.int64),
                part.column(2).to_numpy()[row], part.column(4).to_numpy()[row], part.column(5).to_numpy()[row] + np.arange(len(row)) - begin,
            ]
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], names=["one", "two", "copies", "text_key", "start"])


def repeated_strings(docs: DataFrame, column: str = "text") -> DataFrame:
    """(text_key, start, strings): every start of a ``WIDTH``-byte string that the corpus has more than once.

    ``text_key`` is ``xxhash64`` of the text; ``strings`` neighbouring starts
    make up one row. Texts shorter than a string have none.
    """
    texts = docs.select(F.xxhash64(column).alias("text_key"), F.col(column)).where(F.octet_length(column) >= WIDTH)
    runs = texts.mapInArrow(lean(_runs), "anchor long, whole long, text_key long, start long, strings int, times int")
    groups = runs.groupBy("anchor").agg(F.sum("times").alias("n"), F.min("whole").alias("x"), F.max("whole").alias("y")).where("n > 1")
    # stored, so that a join with a very common anchor can be split up
    groups = stored(groups, "anchors")
    shared = stored(runs.join(groups.select("anchor", (F.col("x") != F.col("y")).alias("mixed")), "anchor"), "shared-runs")
    place = ["text_key", "start", (F.col("strings") * F.col("times")).alias("strings")]
    mixed = shared.where("mixed")
    kinds = stored(mixed.groupBy("anchor", "whole").agg(F.sum("times").alias("copies"), F.min(F.struct("text_key", "start", "strings")).alias("p")), "run-kinds")
    equal = shared.where("not mixed").select(*place).union(mixed.join(kinds.where("copies > 1").select("anchor", "whole"), ["anchor", "whole"]).select(*place))

    # groups with a run that occurs once: its strings may still stand in other runs
    open_groups = kinds.groupBy("anchor").agg(F.count("*").alias("n"), F.min("copies").alias("least")).where("least = 1")
    rest = kinds.join(open_groups.select("anchor", (F.col("n") > GROUP_RUNS).alias("large")), "anchor")
    by_text = rest.groupBy("p.text_key").agg(F.collect_list(F.struct("anchor", "whole", "copies", "large", "p.start", "p.strings")).alias("runs"))
    packed = _packed(texts.select(F.col(column)), column)
    cut_fields = "anchor long, whole long, copies long, large boolean, text_key long, start long, bytes binary"
    cut = stored(packed.join(by_text, "text_key").select("text_key", "packed", "runs").mapInArrow(lean(_cut), cut_fields), "run-bytes")
    small = cut.where("not large").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(lean(_sorted_runs), "text_key long, start long, strings int")
    single = cut.where("large").dropDuplicates(["anchor", "whole"]).mapInArrow(lean(_single_strings), "one long, two long, copies long, text_key long, start long")
    # stored for the same reason as the anchors
    again = stored(single.groupBy("one", "two").agg(F.count("*").alias("n")).where("n > 1").select("one", "two"), "common-strings")
    large = single.where("copies = 1").join(again, ["one", "two"]).select("text_key", "start", F.lit(1).alias("strings"))
    return equal.union(small).union(large)


def without_repeats(docs: DataFrame, column: str = "text", whole_characters: bool = False) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` and the bytes that stay, ``kept``, instead of ``column``.

    Every byte inside a repeated ``WIDTH``-byte string goes, in all places
    where it stands, so both of two equal long texts end up empty. NULL counts
    as empty; texts shorter than a string stay whole. All rows stay. With
    ``whole_characters``, bytes of a character of which another part went go too,
    so that ``kept`` is text. Columns of ``docs`` that have the name of a new one
    are replaced, the others stay.
    """
    added = ["n_bytes", "n_removed", "n_spans", "kept"]
    others = [c for c in docs.columns if c != column and c not in added]

    def remove(both: pa.Array) -> list:
        sizes, removed, spans, kept = [], [], [], []
        for packed, strings in zip(both.field(0), both.field(1)):
            text = _unpack(packed)
            parts, end, n, gone = [], 0, 0, 0
            for s in sorted((s["start"], s["start"] + s["strings"] + WIDTH - 1) for s in strings.as_py() or []):
                if s[0] > end or not n:
                    parts.append(text[end : s[0]])
                    n, gone, end = n + 1, gone + s[1] - s[0], s[1]
                elif s[1] > end:
                    gone, end = gone + s[1] - end, s[1]
            sizes.append(len(text))
            removed.append(gone)
            spans.append(n)
            rest = b"".join([*parts, text[end:]])
            kept.append(rest.decode("utf-8", "ignore").encode() if whole_characters else rest)
        return [pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())]

    strings = repeated_strings(docs, column).groupBy("text_key").agg(F.collect_set(F.struct("start", "strings")).alias("strings"))
    # the other columns travel in one struct, so that their names can't clash with those needed here
    rows = docs.select(F.struct(F.lit(0), *[F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(others)]).alias("row"), F.col(f"`{column}`").alias("text"))
    joined = _packed(rows, "text").join(strings, "text_key", "left").select("row", F.struct("packed", "strings").alias("both"))
    cut = add_text_columns(joined, "both", "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary", remove, keep=False)
    return cut.select(*[F.col(f"row.c{k}").alias(c) for k, c in enumerate(others)], *added)


def remove_document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: bytes, bytes and spans removed as repeated, and the digest of what stays."""
    cleaned = without_repeats(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
