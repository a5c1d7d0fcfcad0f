"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it is connected to.

    ``links`` has the columns ``a`` and ``b`` (long).  The result has one row
    ``(node, root)`` per node of a link, the root itself included; an empty
    table gives an empty one.

    Alternates "large star" and "small star" steps: each links a node's
    neighbours straight to the smallest of them, so long chains shorten by
    more than half each round.  Both steps take minima, which combine before
    the shuffle, and joins that adaptive execution can split, so a node with
    very many links needs no task that holds them all.  Every round is
    checkpointed, which cuts the lineage and survives lost executors.
    """
    edges = (links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
             .where("hi > lo").distinct().checkpoint())
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
        both = edges.union(edges.select("lo", "hi")).toDF("node", "peer")
        least = both.groupBy("node").agg(F.least("node", F.min("peer")).alias("root"))
        large = (both.where("peer > node").join(least, "node")
                 .select(F.col("peer").alias("hi"), F.col("root").alias("lo")).distinct())
        least = large.groupBy("hi").agg(F.min("lo").alias("root"))
        small = large.join(least, "hi").select(F.col("lo").alias("hi"), F.col("root").alias("lo"))
        edges = small.where("hi > lo").union(least.select("hi", "root")).distinct().checkpoint()
    return (edges.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
            .union(edges.select("lo", "lo").distinct()))
