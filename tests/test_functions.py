"""Column expressions and operators on small made-up rows, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from monthwise.functions import text
from monthwise.operators.latest import latest_per_key
from monthwise.operators.position import contiguous_fold, global_positions


def _one(spark, values, expr, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col(df.columns[0]))).collect()]


def test_periods(spark):
    texts = ["2017.1", "2017.01", " 2017.01 ", "2017.01 M", "2023년01월", "2017.13", "2017.0", "Region", None, "17.01"]
    assert _one(spark, texts, text.period_year_month) == [
        "2017-01", "2017-01", "2017-01", "2017-01", "2023-01", None, None, None, None, None]
    assert _one(spark, texts, text.period_month)[:5] == [1, 1, 1, 1, 1]
    assert _one(spark, texts, text.period_year)[5] is None


def test_numbers(spark):
    texts = ["3.7", " 1,234 ", "-", "x", "n/a", "..", "", None, "1e5", "+2", ".5", "12,345,678"]
    assert _one(spark, texts, text.parse_number) == [
        3.7, 1234.0, None, None, None, None, None, None, None, 2.0, 0.5, 12345678.0]
    assert _one(spark, ["1,234", "12.5", "x", None], text.parse_integer) == [1234, None, None, None]


def test_thousands_are_exact(spark):
    # 1.001 * 1000 is 1000.9999999999999 in binary floating point
    assert _one(spark, [1.001, 3.7, 0.0, -2.5, None], text.thousands_exact, "v double") == [
        1001, 3700, 0, -2500, None]


def test_labels_and_codes(spark):
    assert _one(spark, ["  A  Farming,  forestry ", "All industries"], text.clean_label) == [
        "A Farming, forestry", "All industries"]
    assert _one(spark, ["A Farming", "All industries", "V Other", "U Extraterritorial bodies"],
                text.industry_code) == ["A", None, None, "U"]
    assert _one(spark, [" 1100010000", "11000x", "", None, "99999999999999999999"], text.area_id_from_code) == [
        1100010000, None, None, None, None]


def test_usual_and_odd_spellings_are_read_alike(spark):
    # made-up texts around the edges of the usual forms
    texts = ["2017.12", "0999.1", "+201.10", "2017.+1", "2017.1 ", "2017.1월", "2017년9", "2017-10", "2017.123", "2017.", "２017.1"]
    assert _one(spark, texts, text.period_year_month) == [
        "2017-12", "0999-01", None, None, "2017-01", "2017-01", "2017-09", None, "2017-12", None, None]
    labels = ["A\tB", "A\r\nB", " A B ", "A \fB", None, "", "A\u00a0B"]
    assert _one(spark, labels, text.clean_label) == ["A B", "A B", "A B", "A B", None, "", "A\u00a0B"]


def test_latest_wins_newest_blank_replaces_value(spark):
    t1, t2 = dt.datetime(2020, 1, 1), dt.datetime(2020, 2, 1)
    rows = [("a", t1, 5.0), ("a", t2, None), ("b", t1, 1.0), ("b", t1, 3.0), ("b", t1, 3.0),
            ("c", t2, None), ("c", t2, 4.0), ("d", t1, None)]
    df = spark.createDataFrame(rows, "k string, loaded_at timestamp_ntz, value double")
    got = {r["k"]: (r["loaded_at"], r["value"]) for r in latest_per_key(df, ["k"], cluster_by=["k"]).collect()}
    assert got == {"a": (t2, None), "b": (t1, 3.0), "c": (t2, 4.0), "d": (t1, None)}


def test_latest_wins_equals_brute_force_with_a_hot_key(spark):
    import random

    rng = random.Random(7)
    loads = [dt.datetime(2020, m, 1) for m in range(1, 6)]
    rows = []
    for _ in range(3000):
        # one key gets about a third of all rows, many of them exact copies
        key = ("hot", 1) if rng.random() < 0.34 else (rng.choice("abcdef"), rng.randint(1, 4))
        value = None if rng.random() < 0.2 else float(rng.randint(0, 5))
        rows.append((*key, rng.choice(loads), value))
    df = spark.createDataFrame(rows, "k string, m int, loaded_at timestamp_ntz, value double")
    want = {}
    for k, m, at, v in rows:
        best_at, vals = want.get((k, m), (None, []))
        if best_at is None or at > best_at:
            want[(k, m)] = (at, [v])
        elif at == best_at:
            vals.append(v)
    want = {key: (at, max((v for v in vals if v is not None), default=None)) for key, (at, vals) in want.items()}
    for cluster in (None, ["m"]):
        got = {(r["k"], r["m"]): (r["loaded_at"], r["value"])
               for r in latest_per_key(df, ["k", "m"], cluster_by=cluster).collect()}
        assert got == want


def test_positions_and_folds(spark):
    rows = [(f"2020-{m:02d}", a) for m in range(1, 4) for a in (3, 1, 2)]
    df = spark.createDataFrame(rows, "ym string, a int")
    pos = sorted((r["position"], r["ym"], r["a"]) for r in global_positions(df, "ym", "a").collect())
    assert [p[0] for p in pos] == list(range(9))
    assert [(p[1], p[2]) for p in pos] == sorted(rows)
    folds = spark.range(12).select(contiguous_fold(F.col("id"), 12, 5).alias("f")).collect()
    assert [r["f"] for r in folds] == [0, 0, 0, 1, 1, 1, 2, 2, 3, 3, 4, 4]


def test_top_k_per_group_equals_single_window(spark):
    from pyspark.sql import Window

    from monthwise.operators.ranking import top_k_per_group

    # made-up rows: one hot group with most rows, ties broken by id
    rows = [("hot", i, float(i % 37)) for i in range(2000)] + [("cold", i, float(i)) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, id int, v double")
    order = [F.col("v").desc(), F.col("id")]
    got = sorted(tuple(r) for r in top_k_per_group(df, ["g"], order, 3, "id", buckets=8).collect())
    w = Window.partitionBy("g").orderBy(*order)
    want = sorted(tuple(r) for r in df.withColumn("rank", F.row_number().over(w)).filter("rank <= 3").collect())
    assert got == want


def test_thousands_too_large_give_null(spark):
    from monthwise.functions.text import thousands_exact

    table = spark.createDataFrame([("1.001",), ("99999999999999999999",), (None,)], "v string")
    assert [r[0] for r in table.select(thousands_exact("v")).collect()] == [1001, None, None]


def _plan(df, mode="simple"):
    import contextlib
    import io

    with contextlib.redirect_stdout(io.StringIO()) as text:
        df.explain(mode)
    return text.getvalue()


def test_latest_wins_shuffles_rows_once(spark):
    rows = spark.createDataFrame([("a", 1, dt.datetime(2020, 1, 1), 1.0)], "k string, m int, loaded_at timestamp_ntz, value double")
    for cluster in (None, ["m"]):
        assert _plan(latest_per_key(rows, ["k", "m"], cluster_by=cluster)).count("Exchange ") == 1


def test_texts_are_parsed_once_for_each_row(spark):
    from monthwise.plans.cells import valid_cell_rows
    from monthwise.sources.tables import RAW_SCHEMAS, Tables

    made = Tables(spark, "unused", frames={n: spark.createDataFrame([], s) for n, s in RAW_SCHEMAS.items()})
    rows = valid_cell_rows(made, ["survey"]).select("area_id", "year_month")
    assert not [line for line in _plan(rows).splitlines() if "Filter" in line and "RLIKE" in line]


def test_rows_of_other_items_are_dropped_before_parsing(spark):
    from monthwise.plans.cells import valid_cell_rows
    from monthwise.sources.tables import RAW_SCHEMAS, Tables

    made = Tables(spark, "unused", frames={n: spark.createDataFrame([], s) for n, s in RAW_SCHEMAS.items()})
    lines = _plan(valid_cell_rows(made, ["industry"]).select("area_id", "label", "value")).splitlines()
    parsing = next(i for i, line in enumerate(lines) if "Generate" in line)
    assert any("Filter" in line and "Employed persons" in line for line in lines[parsing + 1:])


def test_latest_wins_holds_no_hash_table_of_all_rows(spark):
    rows = spark.createDataFrame([("a", 1, dt.datetime(2020, 1, 1), 1.0)], "k string, m int, loaded_at timestamp_ntz, value double")
    assert "HashAggregate" not in _plan(latest_per_key(rows, ["k", "m"], cluster_by=["m"]))


def test_industry_labels_are_counted_before_they_are_read(spark):
    from monthwise.plans.dimensions import industry_dimension
    from monthwise.sources.tables import Tables

    # made-up labels: two spellings of one name together outnumber another name
    labels = ["A Farming", "A  Farming", "A Farming ", "A Crops", "A Crops", "B Mining", "All industries"]
    cells = spark.createDataFrame([(x, "Employed persons") for x in labels], "industry_label string, item_label string")
    found = industry_dimension(Tables(spark, "unused", frames={"industry_cells": cells}))
    assert sorted(map(tuple, found.collect())) == [("A", "Farming"), ("B", "Mining")]
    assert "regexp" not in _plan(found).rpartition("HashAggregate")[2]


def test_stored_steps_leave_no_shuffle_files(spark):
    import time

    from monthwise.operators.persist import materialize

    folder = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {f for f in (str(x) for x in folder.getAllFiles().mkString("\n").split("\n")) if "shuffle_" in f and f.endswith(".data")}
    before = files()
    stored = materialize(spark, spark.range(1000).repartition(4, "id"), "numbers")
    until = time.time() + 10
    while files() - before and time.time() < until:  # they are removed in the background
        time.sleep(0.1)
    assert not files() - before
    assert stored.count() == 1000
