"""Repeatable samples and batches of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.operators.ranking import dense_positions

# Up to this many rows, a top-n is taken with Spark's TakeOrderedAndProject
# (each task keeps its own n smallest rows and one task merges them). Larger
# samples are cut at an exact distributed rank instead, so no task ever holds
# more than its share.
TOP_N_IN_ONE_TASK = 200_000


def smallest_n(df: DataFrame, order_by: Sequence[Column | str], n: int | None) -> DataFrame:
    """The ``n`` rows that come first in ``order_by`` order (all rows if ``n`` is None).

    ``order_by`` must be a total order (end with a unique column) for the
    result not to depend on partitioning.
    """
    if n is None:
        return df
    n = int(n)
    if n <= 0:
        return df.limit(0)
    if n <= TOP_N_IN_ONE_TASK:
        return df.orderBy(*order_by).limit(n)
    ranked = dense_positions(df, order_by, name="__pos")
    return ranked.where(F.col("__pos") <= n).drop("__pos")
