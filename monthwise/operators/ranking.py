"""Ordering helpers with explicit tie-breakers and NULL placement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows in a total order (planned as TakeOrderedAndProject:
    each task keeps its own k best, only k rows per task reach the final merge)."""
    return df.orderBy(*order).limit(k)


def rank_within(df: DataFrame, partition: Sequence[str], order: Sequence[Column],
                name: str = "rank") -> DataFrame:
    """Consecutive 1-based rank inside each partition group (ties broken by ``order``)."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    spread_by: str, buckets: int = 64, name: str = "rank") -> DataFrame:
    """Rank 1..k inside each group, robust to one group holding most rows.

    First the best k rows per (group, hash bucket of ``spread_by``) are kept,
    so a hot group is ranked by ``buckets`` tasks; then at most
    ``buckets * k`` rows per group are ranked together. The result equals a
    single window over the group (the order must be total).
    """
    bucket = F.pmod(F.xxhash64(F.col(spread_by)), F.lit(buckets))
    pre = rank_within(df.withColumn("_bucket", bucket), [*group, "_bucket"], order, "_pre")
    kept = pre.filter(F.col("_pre") <= k).drop("_pre", "_bucket")
    ranked = rank_within(kept, group, order, name)
    return ranked.filter(F.col(name) <= k)
