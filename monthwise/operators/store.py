"""Storing checked tables: stage, check keys and references, then replace."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthwise.functions.text import year_of
from monthwise.operators.persist import shuffle_files_removed, unsorted_partitions
from monthwise.session import fresh_dir


class LoadCheckError(ValueError):
    """A key, not-null or foreign-key check failed; nothing was written."""


def key_counts(staged: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """One row per table: the most rows of one key, and the rows with a NULL in their key.

    Good keys are all different, so the rows are sorted and numbered within their key:
    hash tables would hold every key, both before and after the shuffle.
    """
    checks = []
    for name, df in staged.items():
        cols = keys[name]
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
        numbered = df.select(*cols, F.row_number().over(Window.partitionBy(*cols).orderBy(*cols)).alias("_n"))
        checks.append(numbered.agg(F.coalesce(F.max("_n"), F.lit(0)).alias("max_rows"), F.count_if(any_null).alias("null_rows"))
                      .select(F.lit(name).alias("table_name"), "max_rows", "null_rows"))
    return reduce(DataFrame.unionByName, checks)


def key_problems(staged: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]) -> list[str]:
    """Tables with a NULL in their key or a repeated key; all checks run as one job."""
    problems = []
    for r in key_counts(staged, keys).collect():
        if r["null_rows"]:
            problems.append(f"{r['table_name']}: NULL in key {list(keys[r['table_name']])}")
        if r["max_rows"] > 1:
            problems.append(f"{r['table_name']}: duplicate key {list(keys[r['table_name']])}")
    return problems


def reference_problems(references: Sequence[tuple[str, DataFrame, str, DataFrame, str]]) -> list[str]:
    """References (name, rows, column, parent name, parent keys in a column of that name) with unknown values.

    All checks run as one job, a union of anti-join counts.
    """
    checks = []
    for name, df, col, parent_name, parent in references:
        orphans = df.filter(F.col(col).isNotNull()).join(parent.select(col), col, "left_anti")
        checks.append(orphans.agg(F.count(F.lit(1)).alias("orphans")).select(
            F.lit(f"{name}.{col}").alias("fk"), F.lit(f"{parent_name}.{col}").alias("parent"), "orphans"))
    if not checks:
        return []
    return [f"{r['fk']}: values missing from {r['parent']}"
            for r in reduce(DataFrame.unionByName, checks).collect() if r["orphans"]]


def write_by_year(fact: DataFrame, path: str) -> None:
    """Replace a fact stored by year. Without rows, one empty file keeps its columns readable."""
    rows = fact.withColumn("year", year_of("year_month"))
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    with unsorted_partitions(fact.sparkSession):
        (writer if fact.isEmpty() else writer.partitionBy("year")).parquet(path)


def write_tables(staged: Mapping[str, DataFrame], out_dir: str) -> None:
    """Replace every table, in the given order; facts are partitioned by year."""
    for name, df in staged.items():
        with shuffle_files_removed(df.sparkSession):
            if name.startswith("fact_"):
                write_by_year(df, f"{out_dir}/{name}")
            else:
                df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{out_dir}/{name}")


def stage_tables(spark: SparkSession, frames: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Each table written once to a new folder and read back, so that checks and writes don't build it again."""
    staging = fresh_dir(spark, "staging")
    staged = {}
    for name, df in frames.items():
        with shuffle_files_removed(spark):
            df.write.parquet(f"{staging}/{name}")
        staged[name] = spark.read.parquet(f"{staging}/{name}")
    return staged


def store_table(spark: SparkSession, name: str, df: DataFrame, keys: Sequence[str], out_dir: str,
                parents: Mapping[str, tuple[str, DataFrame]] | None = None) -> DataFrame:
    """Replace one table below ``out_dir`` once its keys are unique and known to their parents.

    ``parents`` maps a column to the name and rows of the table that lists its values.
    Returns the rows written, read from their staged files: a later load of the same
    table doesn't change them.
    """
    staged = stage_tables(spark, {name: df})
    problems = key_problems(staged, {name: keys}) + reference_problems([
        (name, staged[name], col, parent_name, parent) for col, (parent_name, parent) in (parents or {}).items()])
    if problems:
        raise LoadCheckError("; ".join(problems))
    write_tables(staged, out_dir)
    return staged[name]
