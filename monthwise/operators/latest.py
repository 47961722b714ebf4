"""Latest delivery wins: one row per key from repeated, revised deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str = "loaded_at",
                   values: Sequence[str] = ("value",), pick: str = "max",
                   cluster_by: Sequence[str] | None = None) -> DataFrame:
    """Keep per key the rows with the greatest ``order``; per value column take
    the largest (``pick="max"``) or smallest (``"min"``) non-null value among them.

    A value column is NULL when every row at the greatest ``order`` is NULL, even
    if an older delivery had a number: a newer blank replaces an older value.
    Exact repeated rows do not change the result.

    Plan: one shuffle, by ``cluster_by`` (a subset of ``keys``) or by all keys. Any later
    aggregate or join on the same columns runs without a further shuffle. Most keys have
    one row only, so a hash table would hold about every row; sorted rows take less than half
    of its memory and of what it spills. With several value columns, each has its own
    best row, and two hash aggregates in place find them, first per (key, order) then per key.
    """
    keys = list(keys)
    near = list(cluster_by or keys)
    placed = df.select(*keys, *values, order).repartition(*near)
    if len(values) == 1:
        value = F.col(values[0])
        best = value.desc_nulls_last() if pick == "max" else value.asc_nulls_last()
        newest = Window.partitionBy(*near, *[k for k in keys if k not in near]).orderBy(F.col(order).desc_nulls_last(), best)
        latest = placed.withColumn("_r", F.row_number().over(newest)).filter("_r = 1")
        return latest.select(*keys, order, F.when(F.col(order).isNotNull(), value).alias(values[0]))
    agg = F.max if pick == "max" else F.min
    per_load = placed.groupBy(*keys, order).agg(*[agg(v).alias(v) for v in values])
    return per_load.groupBy(*keys).agg(
        F.max(order).alias(order), *[F.max_by(v, order).alias(v) for v in values])
