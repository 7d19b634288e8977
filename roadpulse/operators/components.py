"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.session import Workspace


def components(links: DataFrame, space: Workspace, name: str = "graph") -> DataFrame:
    """``node`` and ``component`` (the least id reachable) of every linked node but the least.

    ``links`` has bigint columns ``a`` and ``b``.  Links are rewired to ever smaller
    neighbours until each component is a star around its least node.  Each round joins
    and aggregates links; neighbours are never listed, so a hub may have any number.
    """
    edges = space.save(
        links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct(), f"{name}0"
    )
    mark = None
    for turn in range(1, 1000):
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.min("to").alias("least")).withColumn("least", F.least("node", "least"))
        large = both.where("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        large = space.save(large.distinct(), f"{name}-large{turn}")
        least = large.groupBy("node").agg(F.min("to").alias("least"))
        small = large.join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to")).where("node != to")
        small = space.save(small.unionByName(least.select("node", F.col("least").alias("to"))).distinct(), f"{name}{turn}")
        space.drop(f"{name}{turn - 1}", f"{name}-large{turn}")
        edges, last = small, mark
        mark = tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "to"))).first())
        if mark == last:
            break
    return edges.select("node", F.col("to").alias("component"))
