"""Streaming upkeep of the star schema as feed rows arrive.

Sources are Parquet file streams; every job is restartable from its
checkpoint folder (below the shared checkpoint location) and writes its
results through ``foreachBatch`` in an idempotent way, so a batch that is
replayed after a failure overwrites exactly what it wrote before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.functions.text import is_bad_number, thousands_exact, year_of
from monthwise.operators.persist import materialize
from monthwise.plans.cells import NUMBER_SQL, QUARANTINE_COUNTS_SQL, VALUE_FEEDS, routed_rows, valid_cell_rows
from monthwise.plans.facts import RATE_LABEL, SURVEY_FACT_SQL, SURVEY_THOUSANDS
from monthwise.plans.load import replace_years, write_by_year
from monthwise.session import fresh_dir
from monthwise.sources.tables import RAW_SCHEMAS, Tables


def feed_stream(spark: SparkSession, source_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    """Stream of the rows of ``<source_dir>/<table>*.parquet`` as they appear: single
    files as well as tables stored as a folder of part files."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{source_dir.rstrip('/')}/{table}*.parquet")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


# ------------------------------------------------------------ survey upsert

def _latest(label: str):
    # newest delivery of one metric, largest value on equal load times
    return F.max(F.when(F.col("label") == label, F.struct("loaded_at", "value")))


def survey_state(rows: DataFrame) -> DataFrame:
    """Per area-month the newest (loaded_at, value) of each survey metric.

    As a streaming aggregation this is the checkpointed state: one row per
    area-month, so late, repeated or out-of-order rows only move a cell when
    they are newer (or equally new and larger)."""
    metrics = {"unemployment_rate": RATE_LABEL, **SURVEY_THOUSANDS}
    return rows.groupBy("area_id", "year_month").agg(*[_latest(lab).alias(f"_{n}") for n, lab in metrics.items()])


def fact_from_state(state: DataFrame) -> DataFrame:
    """Unemployment fact rows from survey state rows (NULL rate: no fact row)."""
    return state.select(
        "area_id", "year_month", F.col("_unemployment_rate.value").alias("unemployment_rate"),
        *[thousands_exact(F.col(f"_{n}.value")).alias(n) for n in SURVEY_THOUSANDS])


def upsert_by_year(spark: SparkSession, fact_dir: str, updates: DataFrame, exists: bool) -> None:
    """Replace the updated area-months in the year-partitioned fact: only the
    years present in ``updates`` are rewritten."""
    key = ["area_id", "year_month"]
    fresh = updates.filter(F.col("unemployment_rate").isNotNull()).withColumn("year", year_of("year_month"))
    if exists:
        years = [r[0] for r in updates.select(year_of("year_month")).distinct().collect()]
        stored = spark.read.parquet(fact_dir).filter(F.col("year").isin(years))
        kept = stored.join(updates.select(*key), key, "left_anti")
        replace_years(materialize(spark, kept.unionByName(fresh), "upsert_staging"), fact_dir, years)
    else:
        write_by_year(fresh, fact_dir)


def run_survey_upsert(spark: SparkSession, base_dir: str, source_dir: str, work_dir: str,
                      max_files: int | None = None) -> str:
    """Run the survey upsert stream over the files available now; returns the fact folder."""
    static = Tables(spark, base_dir, frames={"survey_cells": feed_stream(spark, source_dir, "survey_cells", max_files)})
    state = survey_state(valid_cell_rows(static, ["survey"]))
    fact_dir = f"{work_dir}/fact_unemployment_monthly"

    def apply(batch: DataFrame, batch_id: int) -> None:
        updates = materialize(spark, fact_from_state(batch), "survey_updates")
        try:
            spark.read.parquet(fact_dir).limit(1).count()
            exists = True
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc) \
                    and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
                raise
            exists = False
        upsert_by_year(spark, fact_dir, updates, exists)

    query = (state.writeStream.outputMode("update").foreachBatch(apply)
             .option("checkpointLocation", f"{work_dir}/checkpoint").trigger(availableNow=True).start())
    _run(query)
    return fact_dir


def stream_survey_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming upkeep of the unemployment fact as survey cells arrive; the
    final fact equals the batch ingest over the whole table."""
    work = fresh_dir(spark, "stream_survey_upsert")
    fact_dir = run_survey_upsert(spark, base_dir, base_dir, work)
    return spark.read.parquet(fact_dir).drop("year")


# ------------------------------------------------------------ load monitor

def monitor_rows(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    frames = []
    for feed in VALUE_FEEDS:
        s = feed_stream(spark, source_dir, f"{feed}_cells", max_files)
        frames.append(s.select(F.lit(feed).alias("feed"), "file_name", "loaded_at",
                               is_bad_number("value_text").alias("bad"),
                               F.col("area_code").isNull().alias("total")))
    return reduce(DataFrame.unionByName, frames)


def monitor_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("feed", "file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("bad"), 1)).alias("bad_values"),
        F.count(F.when(F.col("total"), 1)).alias("total_rows"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"))


def run_load_monitor(spark: SparkSession, source_dir: str, work_dir: str, max_files: int | None = None) -> str:
    """Keep per-file counts up to date; the complete result table is rewritten per batch."""
    out = f"{work_dir}/load_monitor"

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(out)

    query = (monitor_counts(monitor_rows(spark, source_dir, max_files)).writeStream.outputMode("complete")
             .foreachBatch(apply).option("checkpointLocation", f"{work_dir}/checkpoint")
             .trigger(availableNow=True).start())
    _run(query)
    return out


def stream_load_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivery file counts of rows, unusable values and load times, kept
    up to date as the five single-value feeds stream in."""
    work = fresh_dir(spark, "stream_load_monitor")
    return spark.read.parquet(run_load_monitor(spark, base_dir, work))


# ------------------------------------------------------------ quarantine

def run_quarantine(spark: SparkSession, base_dir: str, source_dir: str, work_dir: str,
                   max_files: int | None = None) -> str:
    """Route arriving rows: 'ok' rows to a clean staging table, the others with
    their reason to a quarantine table, and per-batch counts to a counts table.
    Each batch has its own folder in all three, which is overwritten as a whole, so
    a replayed batch replaces its own output (exactly-once results)."""
    frames = {f"{f}_cells": feed_stream(spark, source_dir, f"{f}_cells", max_files) for f in VALUE_FEEDS}
    routed = routed_rows(Tables(spark, base_dir, frames=frames))

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = materialize(spark, batch, "routed_batch")
        for name, part in {
            "clean_staging": rows.filter(F.col("reason") == "ok"),
            "quarantine": rows.filter(F.col("reason") != "ok"),
            "counts": rows.groupBy("feed", "reason").agg(F.count(F.lit(1)).alias("rows")),
        }.items():
            # partitionBy would sort all rows by their one batch id first
            part.write.mode("overwrite").parquet(f"{work_dir}/{name}/batch_id={batch_id}")

    query = (routed.writeStream.foreachBatch(apply).option("checkpointLocation", f"{work_dir}/checkpoint")
             .trigger(availableNow=True).start())
    _run(query)
    return f"{work_dir}/counts"


def stream_quarantine_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming routing of arriving feed rows into clean and quarantined sets,
    with the running count per feed and reason."""
    work = fresh_dir(spark, "stream_quarantine")
    counts = spark.read.parquet(run_quarantine(spark, base_dir, base_dir, work))
    return counts.groupBy("feed", "reason").agg(F.sum("rows").cast("bigint").alias("rows"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB): the final results equal these batch statements.
STREAM_SURVEY_UPSERT_SQL = SURVEY_FACT_SQL
STREAM_QUARANTINE_CELLS_SQL = QUARANTINE_COUNTS_SQL
STREAM_LOAD_MONITOR_SQL = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, file_name, count(*) AS rows, "
    f"count(*) FILTER (WHERE ({NUMBER_SQL.replace('{c}', 'value_text')}) IS NULL) AS bad_values, "
    f"count(*) FILTER (WHERE area_code IS NULL) AS total_rows, min(loaded_at) AS first_loaded_at, "
    f"max(loaded_at) AS last_loaded_at FROM {feed}_cells GROUP BY file_name" for feed in VALUE_FEEDS)
