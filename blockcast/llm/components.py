"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with over any number of links, for
    every node of ``links`` (columns ``a`` and ``b``) that isn't the smallest itself.

    Alternates the large-star and small-star steps, which hang each node's neighbours on the
    smallest of them, until every link points at a component's smallest node. That takes a number of
    rounds that grows with the logarithm of the nodes; each round's links are checkpointed. A node
    with very many links is aggregated before the shuffle, and its links stay rows.
    """
    edges = _distinct(links.select("a", "b")).checkpoint()
    before = None
    while (now := _state(edges)) != before:
        before = now
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _distinct(_hang(both, both.where("b > a")))
        down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        low = down.groupBy("a").agg(F.min("b").alias("low"))
        edges = _distinct(down.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                          .union(low.select("a", F.col("low").alias("b")))).checkpoint()
    return edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))


def _hang(both: DataFrame, larger: DataFrame) -> DataFrame:
    """Each node's larger neighbours, linked with the smallest of the node and all its neighbours."""
    low = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
    return larger.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _distinct(edges: DataFrame) -> DataFrame:
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(edges: DataFrame) -> tuple:
    """Two sets of links that differ have different sums of hashes, but for a chance of 2**-64."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
