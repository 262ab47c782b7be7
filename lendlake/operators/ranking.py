"""Distributed running totals and ranks.

A window with no partition key runs in a single task, and one keyed by a
label runs in as many tasks as there are labels. ``running_totals`` spreads
the work instead:

1. Rows are range-partitioned by all (group, order) keys, so a heavily
   repeated value of the first order key is still split by the later keys. The
   partition number is the row's bucket; the bucketed rows are checkpointed, so
   that every later step sees the same buckets and none computes the input again.
2. Each bucket is totalled, and the few totals are accumulated into offsets.
3. The running sum is computed inside each bucket with a window, and the
   bucket's offset is added.

The order keys must be non-NULL and unique within a group (add the row id as a
last key to break ties), and group keys must be non-NULL; the result is then
independent of the bucket boundaries, of partitioning and of input order.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.session import shared_dir

DEFAULT_ROWS_PER_BUCKET = 2_000_000


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    sums: Mapping[str, Column],
    group_by: Sequence[str] = (),
    rows_per_bucket: int | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Add inclusive running sums of ``sums`` in ascending ``order_by`` order per group.

    ``order_by`` expressions are ascending; negate a numeric key for a
    descending order. Each output column ``name`` of ``sums`` holds the sum of
    its expression over all rows of the same group up to and including this
    row.
    """
    group_by = list(group_by)
    rows_per_bucket = rows_per_bucket or DEFAULT_ROWS_PER_BUCKET
    keys = [F.col(k) if isinstance(k, str) else k for k in order_by]
    key_names = [f"__k{i}" for i in range(len(keys))]
    sum_names = list(sums.keys())
    tmp_names = [f"__v{i}" for i in range(len(sum_names))]
    keyed = df.select(
        "*",
        *[k.alias(n) for k, n in zip(keys, key_names)],
        *[sums[s].alias(t) for s, t in zip(sum_names, tmp_names)],
    )
    n = n_rows if n_rows is not None else keyed.count()
    n_buckets = max(1, math.ceil(n / max(1, rows_per_bucket)))

    ordering = [F.col(c) for c in key_names]
    if n_buckets == 1:
        w = Window.partitionBy(*group_by).orderBy(*ordering).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        out = keyed
        for s, t in zip(sum_names, tmp_names):
            out = out.withColumn(s, F.sum(t).over(w))
        return out.drop(*key_names, *tmp_names)

    part_cols = group_by + key_names
    shared_dir(df.sparkSession)  # sets the checkpoint folder where the session has none yet
    bucketed = keyed.repartitionByRange(n_buckets, *part_cols).withColumn("__bucket", F.spark_partition_id()).checkpoint()

    totals = bucketed.groupBy(*group_by, "__bucket").agg(
        *[F.sum(t).alias(t) for t in tmp_names]
    )
    before = Window.partitionBy(*group_by).orderBy("__bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        *group_by,
        "__bucket",
        *[F.sum(t).over(before).alias(f"{t}_off") for t in tmp_names],
    )
    joined = bucketed.join(offsets, on=[*group_by, "__bucket"], how="inner")
    w = Window.partitionBy(*group_by, "__bucket").orderBy(*ordering).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = joined
    for s, t in zip(sum_names, tmp_names):
        out = out.withColumn(s, F.sum(t).over(w) + F.coalesce(F.col(f"{t}_off"), F.lit(0)))
    return out.drop(*key_names, *tmp_names, *[f"{t}_off" for t in tmp_names], "__bucket")


def dense_positions(
    df: DataFrame,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
    name: str = "position",
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """1-based position of each row in ``order_by`` order within its group."""
    return running_totals(
        df, order_by, {name: F.lit(1).cast("bigint")}, group_by, rows_per_bucket
    )
