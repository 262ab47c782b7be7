"""Documents cut into token pieces and packed into as few sequences as best fit can reach.

Pieces are packed in branches that one task each handles: largest first, each
into the fullest sequence with room for it. What is full or nearly full is done.
The other sequences become items themselves: those of ``FAN_IN`` branches are
packed again, and so on up a tree of branches. A branch leaves at most one
sequence that is no more than half full, and two that are more than half full
can't be joined, so a branch hands up at most ``FAN_IN`` sequences of each
length: no join higher up can need more of them.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lendlake.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from lendlake.llm.storage import stored
from lendlake.llm.text_columns import lean

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
#: Pieces that a task packs together, about.
BRANCH_PIECES = 200_000
#: Branches whose leftovers are packed together.
FAN_IN = 64


def token_pieces(docs: DataFrame, ranks: dict[bytes, int], size: int = SEQUENCE_TOKENS, end: int = END_TOKEN, column: str = "text", keep_ids: bool = True) -> DataFrame:
    """Pieces of at most ``size`` tokens of each row of ``docs``, with the row's other columns.

    A document is the tokens of its whole text and ``end``; NULL and empty texts
    are ``end`` alone. If it is longer than ``size``, its first piece takes what
    whole pieces leave over. Adds ``piece`` (from 0), ``start`` (tokens before
    it), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers)
    and, unless ``keep_ids`` is false, ``ids``; columns of these names are replaced.
    """
    fields = "piece int, start long, length long, ids_crc32 long" + (", ids array<int>" if keep_ids else "")
    added = StructType.fromDDL(fields)
    others = [c for c in docs.columns if c != column and c not in added.names]
    source = docs.select(*[F.col(f"`{c}`") for c in others], F.col(f"`{column}`").alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("texts", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        for batch in batches:
            rows, pieces, starts, lengths, sums, parts = [], [], [], [], [], [np.zeros(0, np.uint32)]
            for row, text in enumerate(batch.column(len(others))):
                ids = np.append(encoding.encode_to_numpy(text.as_py() or "", disallowed_special=()), end).astype("<u4")
                edges = [0, *range(len(ids) % size or size, len(ids) + 1, size)] if len(ids) > size else [0, len(ids)]
                rows += [row] * (len(edges) - 1)
                pieces += range(len(edges) - 1)
                starts += edges[:-1]
                lengths += np.diff(edges).tolist()
                sums += [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(edges, edges[1:])]
                if keep_ids:
                    parts.append(ids)
            new = [pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())]
            if keep_ids:
                new.append(pa.ListArray.from_arrays(pa.array(np.cumsum([0, *lengths]), pa.int32()), pa.array(np.concatenate(parts).astype(np.int32))))
            yield pa.RecordBatch.from_arrays([*batch.select(range(len(others))).take(pa.array(rows, pa.int64())).columns, *new], names=[*others, *added.names])

    return source.mapInArrow(lean(run), StructType([*source.schema.fields[: len(others)], *added.fields]))


class OpenSequences:
    """Sequences with room left, by the room that they have."""

    def __init__(self, size: int):
        self.size, self.mask = size, 0
        self.by_room: list[list[int]] = [[] for _ in range(size + 1)]

    def place(self, item: int, length: int) -> tuple[int, int]:
        """Put an item into the fullest sequence that has room; a new one bears the item's number. Returns its number and the place."""
        fits = self.mask >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            sequence = self.by_room[room].pop()
            if not self.by_room[room]:
                self.mask ^= 1 << room
        else:
            room, sequence = self.size, item
        if room > length:
            self.by_room[room - length].append(sequence)
            self.mask |= 1 << room - length
        return sequence, self.size - room


def _best_fit(items: DataFrame, size: int) -> DataFrame:
    """``items`` (branch, item, length and others) with ``sequence`` and ``offset``, packed within each branch."""
    schema = StructType([*items.schema.fields, StructField("sequence", LongType()), StructField("offset", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        branch, sequences = None, None
        for batch in batches:
            placed = []
            for b, item, length in zip(*[batch.column(k).to_pylist() for k in ("branch", "item", "length")]):
                if b != branch:
                    branch, sequences = b, OpenSequences(size)
                placed.append(sequences.place(item, length))
            both = np.array(placed, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(both[:, 0]), pa.array(both[:, 1])], names=schema.names)

    return items.repartition("branch").sortWithinPartitions("branch", F.desc("length"), "item").mapInArrow(lean(run), schema)


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS, branch_pieces: int = BRANCH_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; all other columns stay.

    ``length`` (1 to ``size``) is what a piece needs. The pieces of a sequence
    follow each other without gaps from 0. Equal pieces are packed one by one.
    """
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    # the numbers are stored with the rows, so that they mean the same row in every task
    numbered = stored(pieces.select(F.monotonically_increasing_id().alias("item"), "length", F.struct(*[F.col(f"`{c}`") for c in names]).alias("row")), "pieces")
    short = numbered.where(F.col("length") < size)
    n, least = short.agg(F.count("*"), F.min("length")).first()
    branches = max(1, -(-n // branch_pieces))
    placed = stored(_best_fit(short.withColumn("branch", F.pmod(F.xxhash64("item"), F.lit(branches))), size), "packed")
    left = placed.groupBy("branch", F.col("sequence").alias("item")).agg(F.sum("length").alias("length"))
    alike = Window.partitionBy("branch", "length").orderBy("item")
    while branches > 1:
        branches = -(-branches // FAN_IN)
        open_ones = left.where(F.col("length") <= size - least).withColumn("rank", F.row_number().over(alike)).where(F.col("rank") <= FAN_IN).drop("rank")
        merged = stored(_best_fit(open_ones.withColumn("branch", F.floor(F.col("branch") / FAN_IN)), size), "merged")
        moved = merged.where("item <> sequence").select(F.col("item").alias("sequence"), F.col("sequence").alias("into"), F.col("offset").alias("shift"))
        placed = placed.join(moved, "sequence", "left").withColumns({"sequence": F.coalesce("into", "sequence"), "offset": F.col("offset") + F.coalesce("shift", F.lit(0))}).drop("into", "shift")
        left = merged.groupBy("branch", F.col("sequence").alias("item")).agg(F.sum("length").alias("length"))
    whole = numbered.where(F.col("length") >= size).select("row", F.col("item").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    both = placed.select("row", F.col("sequence").alias("sequence_id"), "offset").union(whole)
    return both.select(*[F.col("row")[c].alias(c) for c in names], "sequence_id", "offset")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document stands among sequences of 1,024 tokens; ranks come from the folder in TOKENIZER_DIR."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return pack_pieces(token_pieces(docs, ranks, keep_ids=False)).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
