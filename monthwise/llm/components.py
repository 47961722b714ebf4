"""Connected components of a graph that is far too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.llm.documents import lineage_cut


def _to_smallest(pairs: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node a to the smallest of them and a itself."""
    least = pairs.groupBy("a").agg(F.min("b").alias("_b")).select("a", F.least("a", "_b").alias("m"))
    linked = pairs.join(least, "a")
    if larger_only:
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return linked.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
        least.select("a", F.col("m").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of the links (a, b) can reach: node, component.

    Stars are formed in turn around larger and smaller neighbours until nothing
    changes. Every step is a grouped minimum and a join, so the hub of a large
    component is combined before the shuffle; no component is gathered anywhere.
    """
    spark = edges.sparkSession
    stars = lineage_cut(spark, edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a <> b").distinct(), "stars")
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both, larger_only=True).distinct()
        small = _to_smallest(large, larger_only=False).where("a <> b").distinct()
        stars = lineage_cut(spark, small, "stars")
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
