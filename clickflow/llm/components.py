"""Connected components of a link table, computed with joins and groupings only."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from clickflow.llm.common import keep_table


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is its smallest node.

    Alternates the large-star and small-star steps: every node's neighbours are re-linked to
    the smallest one among them, until nothing changes.  The number of rounds grows with the
    logarithm of the largest component.  Links keep their number, so a node with very many
    neighbours costs partial minima and a join that adaptive execution can split, never a
    collected group.  Nodes of any orderable type; links to itself and repeats are harmless.
    """
    spark = links.sparkSession

    def linked_to_least(edges: DataFrame) -> DataFrame:
        """From (node, other) to (other or node, least): links to the smallest of the group."""
        least = edges.groupBy("node").agg(F.min("other").alias("near"))
        return least.select("node", F.least("node", "near").alias("least"))

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = keep_table(spark, links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .where(F.col("a") != F.col("b")).distinct(), "links")
    before, now = None, state(edges)
    while now != before:
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(
            edges.select(F.col("b").alias("node"), F.col("a").alias("other")))
        large = (both.where(F.col("other") > F.col("node")).join(linked_to_least(both), "node")
                 .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        least = linked_to_least(large)
        small = (large.join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b"))
                 .union(least.select(F.col("node").alias("a"), F.col("least").alias("b")))
                 .where(F.col("a") != F.col("b")).distinct())
        edges = keep_table(spark, small, "links")
        before, now = now, state(edges)
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct())
