"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.storage import stored


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The component of every node that occurs in ``links`` (columns ``a``, ``b``, both bigint).

    Returns ``node`` and ``component``, the smallest node that can be reached from it, one
    row per node. Links of a node to itself are ignored, so a node with no other link is
    absent. An empty table gives an empty table.

    Each round hangs every node's neighbours on the smallest of them (first the larger
    neighbours, then the smaller ones), until all nodes of a component hang on its smallest.
    The number of rounds grows with the logarithm of the longest path. A node with very many
    links is one side of an ordinary join, which adaptive execution splits.
    """
    edges = _stored_edges(spark, links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")))
    mark = _fingerprint(edges)
    while True:
        edges = _stored_edges(spark, _hang_smaller(_hang_larger(edges)))
        if (after := _fingerprint(edges)) == mark:
            break
        mark = after
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _stored_edges(spark: SparkSession, edges: DataFrame) -> DataFrame:
    return stored(spark, edges.where("u > v").distinct(), "components")


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))"), F.expr("sum(v % 1000003)")).first())


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Each node's larger neighbours linked with its smallest neighbour, or with itself."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.least("m", "u").alias("v"))


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours linked with the smallest of them."""
    edges = edges.where("u > v").distinct()
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v")))
