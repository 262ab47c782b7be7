"""Key cleaning: dropping rows without a key and keeping the first row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key is not NULL (an empty or blank key is kept)."""
    return df.where(F.col(key).isNotNull())


def first_row_per_key(df: DataFrame, key: str, order: str, columns: Sequence[str] | None = None) -> DataFrame:
    """For each key, the row with the smallest ``order`` value.

    Implemented as one aggregation of ``min(struct(order, ...))`` rather than a
    ``row_number`` window: the minimum is combined map-side before the
    shuffle, so a key repeated on a large share of the rows is reduced to one
    row per input partition instead of being sorted in one task. ``order``
    must be unique, so the comparison never looks past it. The structs are made
    before the grouping, which then moves one value per row and not every column.
    """
    columns = [c for c in (columns or df.columns) if c not in (key, order)]
    rows = df.select(key, F.struct(order, *columns).alias("__first"))
    picked = rows.groupBy(key).agg(F.min("__first").alias("__first"))
    return picked.select(key, *[F.col(f"__first.{c}").alias(c) for c in [order, *columns]])


def key_occurrences(df: DataFrame, key: str, order: str) -> DataFrame:
    """Per key: the smallest ``order`` value and the number of rows."""
    return df.groupBy(key).agg(
        F.min(order).alias(order), F.count(F.lit(1)).alias("n_rows")
    )
