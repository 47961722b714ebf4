"""Cutting lineage through the shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from monthwise.session import fresh_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def shuffle_files_removed(spark: SparkSession) -> AbstractContextManager[None]:
    """Each write within removes its shuffle files once it is done.

    Otherwise they stay until the session collects garbage, so a job of many
    steps would hold those of all its steps at once.
    """
    return _setting(spark, _CLEANUP, "true")


def unsorted_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Partitioned writes within keep one file open for each partition of a task.

    Otherwise each task sorts all of its rows by partition first. With more partitions
    than this, as no table by year or by reason has, Spark sorts the remaining rows.
    """
    return _setting(spark, _OPEN_FILES, "100")


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    Iterative consumers (model fitting, sweeps) then start from stored files:
    a lost executor re-reads them instead of recomputing the whole lineage.
    """
    path = fresh_dir(spark, name)
    with shuffle_files_removed(spark):
        df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
