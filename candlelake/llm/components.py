"""Connected components of an undirected graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import prepare


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of an edge.

    ``edges`` has the long columns ``a`` and ``b``; repeats and loops do no harm.
    Each round first hangs the larger neighbours of every node on its smallest
    neighbour, then the smaller ones, until every node hangs on its component's
    smallest node.  That takes a number of rounds that grows with the logarithm of
    the graph, and no node's neighbours are ever gathered in one place: they are
    only reduced to a minimum and joined with it.
    """
    prepare(edges.sparkSession)
    current = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current = current.distinct().checkpoint()
    seen = None
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # A node without larger neighbours keeps its link to the smallest one.
        large = large.unionByName(least.where("least < a").select("a", F.col("least").alias("b"))).distinct()
        large = large.checkpoint()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        current = small.unionByName(least.select("a", F.col("least").alias("b"))).distinct().checkpoint()
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
