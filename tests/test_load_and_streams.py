"""Load, incremental load, upsert and streaming jobs: final tables equal the
batch jobs whatever the stop points, batching or arrival order."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from monthwise.operators.store import key_counts
from monthwise.plans import facts
from monthwise.plans.cells import quarantine_rejected_cells
from monthwise.streaming import feeds

from conftest import assert_same_rows, rows_of


def _rows(df):
    return rows_of(df.toPandas())


def _split_table(src: str, dest_dir: str, table: str, parts: int) -> list[str]:
    """Cut one raw table into ``parts`` files, rows interleaved so every part
    mixes old and new deliveries (out-of-order arrival)."""
    data = pq.read_table(src)
    paths = []
    for i in range(parts):
        idx = list(range(parts - 1 - i, data.num_rows, parts))
        path = os.path.join(dest_dir, f"{table}-{i}.parquet")
        pq.write_table(data.take(idx), path)
        paths.append(path)
    return paths


def test_survey_stream_out_of_order_batches_and_restart(spark, sf_tiny):
    source = tempfile.mkdtemp(prefix="src-")
    parts = _split_table(os.path.join(sf_tiny, "survey_cells.parquet"), tempfile.mkdtemp(prefix="parts-"),
                         "survey_cells", 4)
    work = tempfile.mkdtemp(prefix="work-")
    for p in parts[:2]:
        os.symlink(p, os.path.join(source, os.path.basename(p)))
    feeds.run_survey_upsert(spark, sf_tiny, source, work, max_files=1)
    for p in parts[2:]:
        os.symlink(p, os.path.join(source, os.path.basename(p)))
    fact_dir = feeds.run_survey_upsert(spark, sf_tiny, source, work, max_files=1)
    got = spark.read.parquet(fact_dir).drop("year")
    want = facts.ingest_survey_facts(spark, sf_tiny)
    assert_same_rows(_rows(got.select(*want.columns)), _rows(want))


def test_quarantine_stream_restart_counts_once(spark, sf_tiny):
    source = tempfile.mkdtemp(prefix="src-")
    scratch = tempfile.mkdtemp(prefix="parts-")
    late = []
    for feed in ("survey", "industry", "population", "education", "age"):
        parts = _split_table(os.path.join(sf_tiny, f"{feed}_cells.parquet"), scratch, f"{feed}_cells", 2)
        os.symlink(parts[0], os.path.join(source, os.path.basename(parts[0])))
        late.append(parts[1])
    work = tempfile.mkdtemp(prefix="work-")
    feeds.run_quarantine(spark, sf_tiny, source, work)
    for p in late:
        os.symlink(p, os.path.join(source, os.path.basename(p)))
    counts = spark.read.parquet(feeds.run_quarantine(spark, sf_tiny, source, work))
    got = counts.groupBy("feed", "reason").agg(F.sum("rows").cast("bigint").alias("rows"))
    assert_same_rows(_rows(got), _rows(quarantine_rejected_cells(spark, sf_tiny)))
    quarantined = spark.read.parquet(f"{work}/quarantine")
    assert quarantined.filter("reason = 'ok'").count() == 0


def test_load_monitor_matches_batch_counts(spark, sf_tiny):
    work = tempfile.mkdtemp(prefix="work-")
    got = spark.read.parquet(feeds.run_load_monitor(spark, sf_tiny, work))
    raw = spark.read.parquet(os.path.join(sf_tiny, "age_cells.parquet"))
    want = raw.groupBy("file_name").count()
    age = got.filter("feed = 'age'").select("file_name", F.col("rows").alias("count"))
    assert_same_rows(_rows(age), _rows(want))


def test_streams_read_tables_stored_in_parts(spark, sf_tiny):
    base = tempfile.mkdtemp(prefix="parts-")
    for name in os.listdir(sf_tiny):
        if name.endswith("_cells.parquet"):
            spark.read.parquet(os.path.join(sf_tiny, name)).repartition(3).write.parquet(os.path.join(base, name))
        else:
            os.symlink(os.path.join(sf_tiny, name), os.path.join(base, name))
    want = facts.ingest_survey_facts(spark, sf_tiny)
    assert_same_rows(_rows(feeds.stream_survey_upsert(spark, base).select(*want.columns)), _rows(want))
    assert_same_rows(_rows(feeds.stream_quarantine_cells(spark, base)), _rows(quarantine_rejected_cells(spark, sf_tiny)))
    assert_same_rows(_rows(feeds.stream_load_monitor(spark, base)), _rows(feeds.stream_load_monitor(spark, sf_tiny)))


def test_batch_without_usable_rows_leaves_a_readable_clean_table(spark, sf_tiny):
    base, work = tempfile.mkdtemp(prefix="totals-"), tempfile.mkdtemp(prefix="routed-")
    for name in os.listdir(sf_tiny):
        if name.endswith("_cells.parquet"):
            spark.read.parquet(os.path.join(sf_tiny, name)).where("area_code IS NULL").write.parquet(os.path.join(base, name))
        else:
            os.symlink(os.path.join(sf_tiny, name), os.path.join(base, name))
    counts = spark.read.parquet(feeds.run_quarantine(spark, base, base, work))
    rejected, clean = (spark.read.parquet(f"{work}/{name}") for name in ("quarantine", "clean_staging"))
    assert counts.agg(F.sum("rows")).first()[0] == rejected.count() > 0
    assert clean.count() == 0 and set(clean.columns) == set(rejected.columns) > {"batch_id", "reason"}


def test_key_checks_count_repeats_and_nulls_without_a_table_of_all_keys(spark, capsys):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (1, "a"), (2, None), (2, None), (None, "b"), (3, "c")], "id long, code string")
    counts = key_counts({"rows": rows, "none": rows.limit(0)}, {"rows": ["id", "code"], "none": ["id"]})
    assert set(map(tuple, counts.collect())) == {("rows", 3, 3), ("none", 0, 0)}
    capsys.readouterr()
    counts.explain()
    assert "Aggregate(keys=[id" not in capsys.readouterr().out
