"""CSV exports, area history, rate vintages, forecasts and the insights stage, on hand-made rows and against a plain parser."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random
import re

import duckdb
import pytest

from conftest import assert_same_rows, rows_of, run_duckdb
from monthwise.operators.store import LoadCheckError, store_table
from monthwise.plans import cells, dimensions, exports, facts, forecast, history, indicators, insights
from monthwise.session import fresh_dir
from monthwise.sources.csv_texts import EXPORTS_SCHEMA
from monthwise.sources.tables import RAW_SCHEMAS, Tables

JAN, FEB, MAR = dt.datetime(2024, 1, 31), dt.datetime(2024, 2, 29), dt.datetime(2024, 3, 31)


def tables(spark, **rows) -> Tables:
    """Hand-made raw tables; those not given are empty."""
    schemas = RAW_SCHEMAS | {"csv_exports": EXPORTS_SCHEMA}
    return Tables(spark, "unused", frames={n: spark.createDataFrame(rows.get(n, []), s) for n, s in schemas.items()})


AREAS = [(11, "Ash", "North", JAN), (12, "Birch", "North", JAN)]
# made-up deliveries in the six layouts, with quotes, byte-order marks, padded codes, repeated and short lines
FILES = [
    (1, "s1", "survey", JAN, "\ufeffPeriod,Item,11,12 ,99,Nationwide\r\n2024.1,Unemployment rate (%),\"3.5\",x,1,9\r\n"
                             "2024.1,Employed  (thousand persons),\"1,200.5\",7\r\n2024.13,Unemployment rate (%),1,1,1,1\r\n"),
    (2, "s2", "survey", FEB, "Period,Item,12\n2024.01,Unemployment rate (%),4\n2024.01,Unemployment rate (%),4\n"),
    (3, "i1", "industry", JAN, "Area,Industry,Item,Unit,2024.01 월,2023.12 월\n11,\"A Farms, \"\"old\"\"\",Employed persons,k,2,1\n"
                               "11,B Mines,Share of employed,%,50,50\n11,Services total,Employed persons,k,8,9\n"),
    (4, "p1", "population", JAN, "Area,2024.01,2024.01\nArea,Total population (persons),Male (persons)\n11,\"1,000\",-\nNationwide,5,5"),
    (5, "u1", "insurance", JAN, "Area,2024년01월,(acquired),(lost),2024년02월,(acquired),(lost)\nArea,Insured,Acquired,Lost,Insured,Acquired,Lost\n"
                                "12,100,5,..,110,6,2"),
    (6, "e1", "education", JAN, "Area,Level,2024.01\n11,Tertiary,3.1\n11,Total,9"),
    (7, "x1", "age", JAN, "<html>service not available</html>"),
    (8, "x2", "age", JAN, None), (9, "x3", "other", JAN, "Area,Level,2024.01\n11,Tertiary,1"), (10, "x4", "age", JAN, ""),
]
CELLS = [
    ("education", 11, "2024-01", "Tertiary", 3.1), ("education", 11, "2024-01", "Total", 9.0),
    ("industry", 11, "2023-12", 'A Farms, "old"', 1.0), ("industry", 11, "2023-12", "Services total", 9.0),
    ("industry", 11, "2024-01", 'A Farms, "old"', 2.0), ("industry", 11, "2024-01", "Services total", 8.0),
    ("insurance", 12, "2024-01", "Acquired", 5.0), ("insurance", 12, "2024-01", "Insured", 100.0), ("insurance", 12, "2024-01", "Lost", None),
    ("insurance", 12, "2024-02", "Acquired", 6.0), ("insurance", 12, "2024-02", "Insured", 110.0), ("insurance", 12, "2024-02", "Lost", 2.0),
    ("population", 11, "2024-01", "Male (persons)", None), ("population", 11, "2024-01", "Total population (persons)", 1000.0),
    ("survey", 11, "2024-01", "Employed (thousand persons)", 1200.5), ("survey", 11, "2024-01", "Unemployment rate (%)", 3.5),
    ("survey", 12, "2024-01", "Employed (thousand persons)", 7.0), ("survey", 12, "2024-01", "Unemployment rate (%)", 4.0),
]


def cell_rows(df):
    return sorted((tuple(r)[:5] for r in df.collect()), key=str)


def test_each_layout_gives_its_cells(spark):
    made = tables(spark, area=AREAS, csv_exports=FILES)
    assert cell_rows(exports.parse_csv_exports(spark, made)) == sorted(CELLS, key=str)


def shuffled(content: str, feed: str, draw: random.Random) -> str:
    """The same file with its lines and value columns in another order; insurance columns move in threes."""
    lines = list(csv.reader(io.StringIO(content)))
    keys = {"survey": 2, "industry": 4, "education": 2, "age": 2}.get(feed, 1)
    width = 3 if feed == "insurance" else 1
    blocks = [list(range(i, i + width)) for i in range(keys, len(lines[0]), width)]
    draw.shuffle(blocks)
    order = [*range(keys), *(i for b in blocks for i in b)]
    lines = [[line[i] if i < len(line) else "" for i in order] for line in lines]
    draw.shuffle(lines)
    out = io.StringIO()
    csv.writer(out, quoting=csv.QUOTE_ALL).writerows(lines)
    return out.getvalue()


def test_order_of_lines_and_columns_does_not_matter(spark):
    draw = random.Random(4)
    files = [(i, n, feed, at, shuffled(text.lstrip("\ufeff"), feed, draw) if i < 7 else text) for i, n, feed, at, text in FILES]
    made = tables(spark, area=AREAS, csv_exports=draw.sample(files, len(files)))
    assert cell_rows(exports.parse_csv_exports(spark, made)) == sorted(CELLS, key=str)


def plain_cells(base):
    """Line by line with the csv module, for files whose keys come first."""
    def month(text):
        found = re.match(r"([0-9]{4})[.년]([0-9]{1,2})", text.strip())
        return found and 1 <= int(found[2]) <= 12 and f"{found[1]}-{int(found[2]):02d}" or None

    def number(text):
        text = text.strip().replace(",", "")
        return float(text) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", text) else None

    known = {r[0] for r in duckdb.sql(f"SELECT area_id FROM '{base}/area.parquet'").fetchall()}
    best = {}
    for feed, loaded, content in duckdb.sql(f"SELECT feed, loaded_at, content FROM '{base}/csv_exports.parquet'").fetchall():
        lines = list(csv.reader(io.StringIO(content.lstrip("\ufeff"))))
        head = lines[0] if lines and lines[0][0] in ("Area", "Period") else []
        for line in lines[1:]:
            current = None
            for i, title in enumerate(head):
                current = month(title) or (current if feed == "insurance" else None)
                by_area = feed == "survey" and i > 1
                area, when = (title, month(line[0])) if by_area else (line[0], current)
                label = line[1] if feed not in ("population", "insurance") else lines[1][i]
                if not when or not area.strip().isdigit() or int(area) not in known or feed == "industry" and line[2] != "Employed persons":
                    continue
                value = number(line[i])
                key = feed, int(area), when, " ".join(label.split())
                best[key] = max(best.get(key, (loaded, False, 0.0)), (loaded, value is not None, value or 0.0))
    return [(*key, value if given else None, loaded) for key, (loaded, given, value) in best.items()]


@pytest.mark.parametrize("which", ["sf_tiny", "odd_dir"])
def test_delivered_files_equal_a_plain_parser(spark, request, which):
    base = request.getfixturevalue(which)
    assert sorted(map(tuple, exports.parse_csv_exports(spark, base).collect()), key=str) == sorted(plain_cells(base), key=str)


CODES = [("education", "Tertiary", 4), ("education", "Tertiary", 4), ("age", "15 - 19", 1)]
FACTS = [
    ("fact_employment_by_education", 11, "2024-01", "4", "employed_count", 3100.0),
    ("fact_employment_by_industry_monthly", 11, "2023-12", "A", "employed_persons", 1000.0),
    ("fact_employment_by_industry_monthly", 11, "2024-01", "A", "employed_persons", 2000.0),
    ("fact_employment_insurance", 12, "2024-01", "", "insured_count", 100.0), ("fact_employment_insurance", 12, "2024-01", "", "new_insured", 5.0),
    ("fact_employment_insurance", 12, "2024-01", "", "terminated_insured", 0.0),
    ("fact_employment_insurance", 12, "2024-02", "", "insured_count", 110.0), ("fact_employment_insurance", 12, "2024-02", "", "new_insured", 6.0),
    ("fact_employment_insurance", 12, "2024-02", "", "terminated_insured", 2.0),
    ("fact_population_monthly", 11, "2024-01", "", "total_pop", 1000.0),
    ("fact_unemployment_monthly", 11, "2024-01", "", "employed_persons", 1200500.0), ("fact_unemployment_monthly", 11, "2024-01", "", "unemployment_rate", 3.5),
    ("fact_unemployment_monthly", 12, "2024-01", "", "employed_persons", 7000.0), ("fact_unemployment_monthly", 12, "2024-01", "", "unemployment_rate", 4.0),
]


def test_export_load_replaces_its_tables(spark):
    made, out = tables(spark, area=AREAS, csv_exports=FILES, label_code=CODES), fresh_dir(spark, "export_load")
    for _ in range(2):
        assert sorted(map(tuple, exports.load_csv_exports(spark, made, out).collect())) == FACTS
        assert spark.read.parquet(f"{out}/fact_employment_by_education").count() == 1
        empty = spark.read.parquet(f"{out}/fact_employment_by_age")
        assert empty.isEmpty() and empty.columns[:4] == facts.FACT_COLUMNS["fact_employment_by_age"]
        assert sorted(r.file_name for r in spark.read.parquet(f"{out}/files_without_cells").collect()) == ["x1", "x2", "x3", "x4"]


def test_repeated_keys_are_not_stored(spark):
    out = fresh_dir(spark, "refused")
    twice = spark.createDataFrame([(1, "a"), (1, "b")], "k int, v string")
    with pytest.raises(LoadCheckError, match="duplicate key"):
        store_table(spark, "t", twice, ["k"], out)
    with pytest.raises(LoadCheckError, match="missing from parents.k"):
        store_table(spark, "t", twice.where("v = 'a'"), ["k"], out, {"k": ("parents", twice.limit(0))})
    assert not Tables(spark, out, paths={"t": f"{out}/t"}).has("t")


def test_single_jobs_store_their_tables(spark, sf_tiny):
    out = fresh_dir(spark, "single_jobs")
    for job, name in [(dimensions.build_area_dimension, "dim_area"), (dimensions.build_industry_dimension, "dim_industry"),
                      (facts.ingest_industry_facts, "fact_employment_by_industry_monthly"), (facts.ingest_age_facts, "fact_employment_by_age")]:
        got = job(spark, sf_tiny, out_dir=out)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, spark.read.parquet(f"{out}/{name}").select(got.columns).collect()))
    dimensions.build_code_dimensions(spark, sf_tiny, out_dir=out)
    assert (spark.read.parquet(f"{out}/dim_education").count(), spark.read.parquet(f"{out}/dim_age_group").count()) == (4, 6)
    counts = {(r.feed, r.reason): r.rows for r in cells.quarantine_rejected_cells(spark, sf_tiny, out_dir=f"{out}/quarantine").collect()}
    stored = spark.read.parquet(f"{out}/quarantine").groupBy("feed", "reason").count().collect()
    assert {(r.feed, r.reason): r["count"] for r in stored} == {k: n for k, n in counts.items() if k[1] != "ok"}


PROVINCES = {"province": [(1, "North Province")], "province_alias": [("North", 1), ("North Province", 1)]}
VERSIONS = [
    (11, "Ash", " North", JAN), (11, "Ash", "North Province", FEB), (11, "Elm", "North", MAR), (11, "Fir", "North", MAR),
    (11, "Ash", "North", dt.datetime(2024, 5, 1)), (11, "Ash", "North", dt.datetime(2024, 5, 1)), (12, "Yew", "unheard-of", FEB)]


def test_area_history_merges_equal_neighbours(spark):
    made, out = tables(spark, area=VERSIONS, **PROVINCES), fresh_dir(spark, "area_history")
    may = dt.datetime(2024, 5, 1)
    assert sorted(map(tuple, history.area_history_dimension(spark, made, out).collect()), key=str) == [
        (11, "Ash", 1, "North Province", JAN, MAR, False), (11, "Ash", 1, "North Province", may, None, True),
        (11, "Elm", 1, "North Province", MAR, may, False), (12, "Yew", None, None, FEB, None, True)]
    assert spark.read.parquet(f"{out}/dim_area_history").count() == 4


def rate_cells(*rows):
    return [("f", at, "r", str(area), period, "Unemployment rate (%)", value) for area, period, value, at in rows]


def test_facts_take_the_name_of_their_month(spark):
    cells_ = rate_cells(*[(11, f"2024.{m}", "1", JAN) for m in (1, 3, 4, 5, 6)], (12, "2024.1", "2", JAN))
    got = history.unemployment_as_named(spark, tables(spark, area=VERSIONS, survey_cells=cells_, **PROVINCES)).collect()
    # May starts at the very time of the last version; months before the first version take it
    assert sorted((r.area_id, r.year_month, r.area_name, r.current_name, r.renamed) for r in got) == [
        (11, "2024-01", "Ash", "Ash", False), (11, "2024-03", "Ash", "Ash", False), (11, "2024-04", "Elm", "Ash", True),
        (11, "2024-05", "Ash", "Ash", False), (11, "2024-06", "Ash", "Ash", False), (12, "2024-01", "Yew", "Yew", False)]


def test_vintages_follow_new_changed_and_withdrawn_rates(spark):
    cells_ = rate_cells((11, "2024.1", "3", JAN), (12, "2024.1", "5", JAN), (11, "2024.1", "4", dt.datetime(2024, 3, 5)),
                        (12, "2024.1", "-", dt.datetime(2024, 4, 1)), (12, "2024.2", "1", dt.datetime(2024, 4, 1)), (99, "2024.1", "9", JAN))
    got = history.national_rate_vintages(spark, tables(spark, area=AREAS, survey_cells=cells_)).collect()
    assert sorted(map(tuple, got)) == [
        ("2024-01", "2024-01", 2, 4.0, 2), ("2024-02", "2024-01", 2, 4.0, 0), ("2024-03", "2024-01", 2, 4.5, 1),
        ("2024-04", "2024-01", 1, 4.0, 1), ("2024-04", "2024-02", 1, 1.0, 1)]
    assert history.national_rate_vintages(spark, tables(spark)).isEmpty()


@pytest.mark.parametrize("job", [history.area_history_dimension, history.unemployment_as_named, history.national_rate_vintages,
                                 insights.run_all_insights], ids=lambda job: job.__name__)
@pytest.mark.parametrize("which", ["sf_tiny", "odd_dir"])
def test_job_matches_sql(spark, request, which, job):
    base = request.getfixturevalue(which)
    module = insights if job is insights.run_all_insights else history
    got = job(spark, base).toPandas()
    assert_same_rows(rows_of(got), rows_of(run_duckdb(getattr(module, f"{job.__name__.upper()}_SQL"), base)[list(got.columns)]), abs_tol=1e-6)


def test_last_vintage_is_the_full_fact(spark, sf_tiny):
    got = history.national_rate_vintages(spark, sf_tiny).toPandas()
    rates = facts.survey_fact(Tables(spark, sf_tiny)).toPandas().groupby("year_month")["unemployment_rate"].agg(["size", "mean"])
    last = got[got["vintage"] == got["vintage"].max()]
    assert_same_rows(rows_of(last[["year_month", "areas", "mean_rate"]]), rows_of(rates.reset_index()))


def test_recovery_needs_successive_months(spark):
    months = [f"2019.{m}" for m in range(3, 13)] + ["2020.1", "2020.2"]
    before = [(11, m, "3", JAN) for m in months if m != "2019.7"]
    after = {"2020.3": "5", "2020.4": "3", "2020.5": "2", "2020.6": "6", "2020.7": "1", "2020.8": "3", "2020.9": "3",
             "2020.11": "3", "2020.12": "3", "2021.1": "2", "2021.2": "6", "2021.3": "300"}
    cells_ = rate_cells(*before, *[(11, m, v, JAN) for m, v in after.items()], (12, "2020.3", "5", JAN))
    got = indicators.shock_recovery_time(spark, tables(spark, area=AREAS, survey_cells=cells_)).collect()
    # July has no base, October no rate, March 2021 is implausible; the peak comes first in June
    assert list(map(tuple, got)) == [(11, 0.6, 3.0, "2020-06", "2020-11", 8)]


def test_forecasts_beat_last_years_rates(spark, sf_small):
    model = fresh_dir(spark, "forecast_model")
    got = forecast.forecast_area_rates(spark, sf_small, model).toPandas()
    known = facts.survey_fact(Tables(spark, sf_small)).select("area_id", "year_month", "unemployment_rate").toPandas()
    months = known.groupby("area_id")["year_month"].apply(lambda m: (m < "2024-10").sum())
    assert set(got["area_id"]) == set(months[months >= 24].index) and (got.groupby("area_id").size() == 24).all()
    assert got["forecast"].between(0, 100).all() and got.loc[got["kind"] == "forecast", "actual"].isna().all()
    known["year_month"] = [f"{int(m[:4]) + 1}{m[4:]}" for m in known["year_month"]]
    both = got.dropna(subset="actual").merge(known, on=["area_id", "year_month"])
    assert (both["forecast"] - both["actual"]).abs().median() < 0.95 * (both["unemployment_rate"] - both["actual"]).abs().median()
    assert {r.kind for r in spark.read.parquet(f"{model}/levels").select("kind").distinct().collect()} == {"backtest", "forecast"}
    again = forecast.forecast_area_rates(spark, sf_small, model).toPandas()
    assert sorted(rows_of(got), key=str) == sorted(rows_of(again), key=str)
    assert forecast.forecast_area_rates(spark, tables(spark)).isEmpty()
