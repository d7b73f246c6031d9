"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapcat.llm.work import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node that has an edge with the smallest node it can reach.

    ``edges`` has two columns of one ordered type, ``a`` and ``b``.  Each round first links the larger
    neighbours of every node to its smallest neighbour, then the smaller ones, which flattens every component into a
    star around its smallest node in a number of rounds that grows with the logarithm of its longest path.  Only the
    count and a checksum of the edges reach the driver.  Returns ``node`` and ``label``; no edges give no rows.
    """
    links = _distinct(edges)
    before = None
    while True:
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("label")).union(
                links.select("b", "b").distinct())
        before = now
        links = _distinct(_to_smallest(_to_smallest(links, larger=True), larger=False))


def _distinct(edges: DataFrame) -> DataFrame:
    """Each edge once, larger node first, without loops."""
    return saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .distinct(), "components")


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger neighbours (or its smaller ones and itself) to its smallest neighbour."""
    both = edges.union(edges.select("b", "a")) if larger else edges
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    if larger:
        least = least.select("a", F.least("a", "m").alias("m"))
        return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return both.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", "m"))
