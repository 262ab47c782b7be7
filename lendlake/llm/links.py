"""Connected components of a graph given as links, with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.storage import stored


def _are_stars(pairs: DataFrame) -> bool:
    """Whether every node of (a, b), a > b, either has one smaller neighbour or only larger ones."""
    end = lambda node, up, down: F.struct(F.col(node).alias("node"), F.lit(up).alias("up"), F.lit(down).alias("down"))
    ends = pairs.select(F.explode(F.array(end("a", 1, 0), end("b", 0, 1))).alias("e"))
    nodes = ends.groupBy("e.node").agg((F.sum("e.up") + F.max("e.down")).alias("roles"))
    return nodes.where("roles > 1").count() == 0


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node in ``links`` (a, b), root being the smallest node of its component.

    Links are rewired in turns: each node hands its larger neighbours, then its
    smaller ones, to the smallest node that it knows, until every component is
    a star. The number of turns grows with the logarithm of its size.
    """
    pairs = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _are_stars(pairs):
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("p")).select("p.*")
        pairs = stored(small.where("a <> b").distinct(), "links")
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(pairs.select("b", "b").distinct())
