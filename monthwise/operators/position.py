"""Exact global row positions without sorting everything in one task."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthwise.operators.persist import materialize

#: monotonically_increasing_id counts the rows of a partition in its lowest 33 bits.
_ROW_BITS = (1 << 33) - 1


def global_positions(df: DataFrame, *order: str, name: str = "position") -> DataFrame:
    """0-based rank of each row in the order of the columns ``order``, which must be unique.

    Rows are range-partitioned on these columns, sorted inside each partition and
    stored with their place there; the sizes of the partitions before then give the
    rank. The number of tasks follows the data, not the number of months or groups.
    """
    placed = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_place", F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_BITS))))
    stored = materialize(df.sparkSession, placed, "ordered_rows")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition, so it is small enough to broadcast
    offsets = (stored.groupBy("_part").agg(F.count("*").alias("_n"))
               .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    return stored.join(F.broadcast(offsets), "_part").select(
        *df.columns, (F.col("_offset") + F.col("_place")).cast("bigint").alias(name))


def mean_ranks(df: DataFrame, group: list[str], value: str, counts: Mapping[str, str]) -> DataFrame:
    """1-based ranks of each ``value`` within its group, one for each column of ``counts``.

    Such a column says how many rows each row stands for in that ranking, and ``counts`` names its
    ranks. Equal values share the mean of their ranks. Returns one row per group and value. The different
    values are range-partitioned, so that a group of any size is ranked by many tasks.
    """
    values = df.groupBy(*group, value).agg(*[F.sum(c).alias(c) for c in counts])
    stored = materialize(df.sparkSession, values.repartitionByRange(*group, value).withColumn("_part", F.spark_partition_id()), "ordered_values")
    so_far = Window.partitionBy(*group, "_part").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # one row per group and partition, so it is small enough to broadcast
    offsets = (stored.groupBy(*group, "_part").agg(*[F.sum(c).alias(f"_all_{c}") for c in counts])
               .select(*group, "_part", *[F.coalesce(F.sum(f"_all_{c}").over(before), F.lit(0)).alias(f"_offset_{c}") for c in counts]))
    last = stored.select("*", *[F.sum(c).over(so_far).alias(f"_last_{c}") for c in counts])
    return last.join(F.broadcast(offsets), [*group, "_part"]).select(*group, value, *[
        (F.col(f"_offset_{c}") + F.col(f"_last_{c}") - (F.col(c) - 1) / 2).alias(name) for c, name in counts.items()])


def contiguous_fold(position, m, k: int = 5):
    """Fold (0..k-1) of 0-based ``position`` among ``m`` rows cut into k consecutive runs;
    the first ``m mod k`` folds are one row larger. ``m`` may be a column or an int."""
    m = F.lit(m) if isinstance(m, int) else m
    q = F.floor(m / k)
    r = m - q * k
    big = r * (q + 1)
    fold = F.when(position < big, F.floor(position / (q + 1))).otherwise(
        r + F.floor(F.try_divide(position - big, q)))
    return fold.cast("int")
