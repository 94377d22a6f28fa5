"""Connected components of a table of links, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.runtime import materialize


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Rows (id, component) for every id in ``links``; the component is the
    smallest id reachable.

    Alternates two steps until the links stop changing: every node hands its
    larger neighbours, then its smaller ones, to the smallest node it knows.
    Links become stars around the component's smallest id in a number of
    rounds that grows with the logarithm of the longest chain.  The minimum
    per node is combined before each shuffle, so a node with very many links
    is no hot spot; each round is written to the shared checkpoint folder.
    Null ids and links of a node with itself are ignored.
    """
    edges = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v"))).distinct())
    edges, before = materialize(edges, "components"), None
    while True:
        both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u != v").distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").select(F.explode(F.array(
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
            F.struct("u", F.col("m").alias("v")))).alias("e")).select("e.u", "e.v").where("u != v").distinct())
        edges = materialize(small, "components")
        state = tuple(edges.agg(F.count("*"), F.expr("sum(xxhash64(u, v) % 1000000007)")).first())
        if state == before:
            break
        before = state
    return (edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
            .union(edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()))
