"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.workspace import new_location


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has columns ``a`` and ``b``, in either direction, repeats allowed.
    Returns ``node`` and ``root`` for every node with a link to another node.
    Each round points neighbours at the smallest node known to them, first at
    larger ones, then at smaller ones, which needs about as many rounds as the
    logarithm of a component's size. Minima are combined before the shuffle, and
    every round is written to the shared checkpoint folder, so that a lost
    executor costs one round at most.
    """
    spark = links.sparkSession
    edges = _saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct()) if state[0] else spark.createDataFrame([], edges.select(F.col("a").alias("node"), F.col("b").alias("root")).schema)
        before = state
        both = edges.union(edges.select("b", "a"))
        larger = _pointed(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.filter("a > b").distinct()
        smaller = larger.groupBy("a").agg(F.min("b").alias("least"))
        moved = larger.join(smaller, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a > b")
        edges = _saved(moved.union(smaller.select("a", F.col("least").alias("b"))).distinct())


def _pointed(both: DataFrame) -> DataFrame:
    """Every link with the smallest node among its first node and that node's neighbours."""
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return both.join(least, "a")


def _saved(table: DataFrame) -> DataFrame:
    path = new_location(table.sparkSession, "links")
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)
