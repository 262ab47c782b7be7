"""Adding columns computed from a text column, batch by batch, on the executors."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def lean(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``run``, but memory that it has freed goes back to the system when the task ends.

    Spark keeps Python workers for later tasks. Without this, each of them
    would hold on to as much as its largest task has ever needed.
    """

    def freeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
        if trim:
            trim(0)

    return freeing


def add_text_columns(df: DataFrame, column: str, fields: str, compute: Callable[[pa.Array], list], keep: bool = True) -> DataFrame:
    """``df`` with the columns of the DDL string ``fields`` computed from ``column``.

    ``compute`` gets the column of one Arrow batch and returns one array per
    field. All other columns pass through, and so does ``column`` unless
    ``keep`` is false; an input column that has the name of a new one is
    replaced by it.
    """
    added = StructType.fromDDL(fields)
    kept = [c for c in df.columns if c not in added.names and (keep or c != column)]
    source = df.select(*[F.col(f"`{c}`") for c in kept], *([] if column in kept else [F.col(f"`{column}`").alias("_source")]))
    at = source.columns.index(column if column in kept else "_source")
    schema = StructType([*source.schema.fields[: len(kept)], *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                new = [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(batch.column(at))]
                yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *new], names=schema.names)

    return source.mapInArrow(lean(run), schema)
