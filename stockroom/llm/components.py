"""Connected components of a table of links, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.session import materialize


def near_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, a small node that it reaches over a few ``links`` (a, b).

    Nodes with one ``component`` are connected; connected ones may still
    differ.  Enough to skip most comparisons inside a component without the
    rounds of :func:`components`.
    """
    both = links.select("a", "b").union(links.select("b", "a"))
    least = both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("m"))
    onward = least.select(F.col("node").alias("m"), F.col("m").alias("component"))
    return least.join(onward, "m").select("node", "component")


def settled(links: DataFrame) -> bool:
    """Whether every larger node ``a`` hangs under one ``b`` only, and no ``b`` under another."""
    larger = links.select(F.col("a").alias("node"), F.lit(1).alias("hangs"))
    ends = larger.union(links.select("b", F.lit(0)))
    times = ends.groupBy("node").agg(F.sum("hangs").alias("under"), F.min("hangs").alias("least"))
    return times.where("under > 1 or (under = 1 and least = 0)").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every node in ``links`` (a, b).

    Each round hangs a node's larger neighbours, then its smaller ones, under
    its smallest neighbour, until every node hangs under the smallest of its
    component.  The rounds follow the logarithm of the longest path; each is
    written to the shared checkpoint folder.  Links that already lead straight
    to the smallest node take no round.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    while not settled(links):
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x"))
        links = materialize(small.select("x.*").where("a > b").distinct(), "links")
    own = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return own.union(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
