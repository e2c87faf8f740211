"""Connected components of a graph whose edges may not fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalflow.llm.common import saved


def _star(edges: DataFrame) -> DataFrame:
    """Link every lower or equal neighbour group of ``u`` to the group's least node."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    return edges.join(least, "u")


def components(edges: DataFrame, name: str = "components") -> DataFrame:
    """node and component (its least node) for every node of ``edges`` (u, v: numbers).

    Large-star and small-star steps in turn shrink the graph to one star for
    each component.  Their count grows with the logarithm of the longest path.
    Each round is saved, so a lost executor repeats no earlier one.
    """
    edges = edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    before = None
    while True:
        edges = saved(edges, name)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        both = edges.union(edges.select("v", "u"))
        large = _star(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
        near = _star(large.distinct())
        small = near.select(F.col("v").alias("a"), "m").union(near.select("u", "m")).toDF("u", "v")
        edges = small.where("u <> v").distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct()
    )
