"""The six monthly facts of the star schema, ingested from clean cells.

Each fact keeps one row per key. Head-counts delivered in thousands are turned
into persons with exact decimal arithmetic and truncated toward zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.functions.text import industry_code, thousands_exact
from monthwise.operators.latest import latest_per_key
from monthwise.operators.store import store_table
from monthwise.plans.cells import (
    AREA_ID_SQL,
    CELL_CLUSTER,
    CELL_CTES_SQL,
    INTEGER_SQL,
    YEAR_MONTH_SQL,
    area_ids,
    clean_feed_cells,
    staged_insurance,
    valid_cell_rows,
)
from monthwise.plans.dimensions import (
    DIMENSION_CTES_SQL,
    age_dimension,
    area_dimension,
    education_dimension,
    industry_dimension,
)
from monthwise.session import shared_dir
from monthwise.sources.tables import Tables, as_tables

# Survey metric labels (after white-space cleaning) and the fact column each feeds.
RATE_LABEL = "Unemployment rate (%)"
SURVEY_THOUSANDS = {
    "unemployment_level": "Unemployed (thousand persons)",
    "labor_force": "Economically active population (thousand persons)",
    "employed_persons": "Employed (thousand persons)",
}
POPULATION_LABEL = "Total population (persons)"
# Insurance counts by the label they have where each is a cell of its own.
INSURANCE_COUNTS = {"insured_count": "Insured", "new_insured": "Acquired", "terminated_insured": "Lost"}

FACT_KEYS = {
    "fact_unemployment_monthly": ["area_id", "year_month"],
    "fact_employment_by_industry_monthly": ["area_id", "industry_code", "year_month"],
    "fact_population_monthly": ["area_id", "year_month"],
    "fact_employment_insurance": ["area_id", "year_month"],
    "fact_employment_by_education": ["area_id", "education_id", "year_month"],
    "fact_employment_by_age": ["area_id", "age_group_id", "year_month"],
}
FACT_COLUMNS = {
    "fact_unemployment_monthly": ["area_id", "year_month", "unemployment_rate", "unemployment_level",
                                  "labor_force", "employed_persons"],
    "fact_employment_by_industry_monthly": ["area_id", "industry_code", "year_month", "employed_persons"],
    "fact_population_monthly": ["area_id", "year_month", "total_pop"],
    "fact_employment_insurance": ["area_id", "year_month", "insured_count", "new_insured", "terminated_insured"],
    "fact_employment_by_education": ["area_id", "education_id", "year_month", "employed_count"],
    "fact_employment_by_age": ["area_id", "age_group_id", "year_month", "employed_count"],
}
# Mandatory measure of each fact: a key whose measure is NULL is not stored.
FACT_MEASURES = {
    "fact_unemployment_monthly": "unemployment_rate",
    "fact_employment_by_industry_monthly": "employed_persons",
    "fact_population_monthly": "total_pop",
    "fact_employment_insurance": "insured_count",
    "fact_employment_by_education": "employed_count",
    "fact_employment_by_age": "employed_count",
}


def _pick(label: str) -> F.Column:
    # after latest wins each (area, month, label) is unique, so max picks that cell
    return F.max(F.when(F.col("label") == label, F.col("value")))


def survey_cells_wide(tables: Tables) -> DataFrame:
    """One row per area-month of the survey feed with the four metrics (before dropping)."""
    cells = clean_feed_cells(tables, ["survey"])
    wide = cells.groupBy("area_id", "year_month").agg(
        _pick(RATE_LABEL).alias("unemployment_rate"),
        *[_pick(label).alias(name) for name, label in SURVEY_THOUSANDS.items()])
    return wide.select(
        "area_id", "year_month", "unemployment_rate",
        *[thousands_exact(name).alias(name) for name in SURVEY_THOUSANDS])


def survey_fact(tables: Tables) -> DataFrame:
    """fact_unemployment_monthly: area-months with a non-null unemployment rate."""
    stored = tables.stored("fact_unemployment_monthly")
    if stored is not None:
        return stored
    return survey_cells_wide(tables).filter(F.col("unemployment_rate").isNotNull())


def ingest_survey_facts(spark, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly unemployment fact per area from the labour-force survey feed."""
    return store_fact(as_tables(spark, base_dir), "fact_unemployment_monthly", out_dir)


def industry_cells_latest(tables: Tables) -> DataFrame:
    """Latest cell per (area, industry code, month); a code delivered under two
    names collapses to the newest delivery, largest value on ties.

    Taking the newest rows per label and then the newest labels per code gives
    the rows at the newest load time of the code and their largest non-null
    value, so one latest-wins step keyed by the code computes the same.
    """
    # ready cells are the newest of their labels, which gives the same
    rows = valid_cell_rows(tables, ["industry"]) if tables.cells is None else clean_feed_cells(tables, ["industry"])
    coded = (rows.withColumn("industry_code", industry_code("label"))
             .filter(F.col("industry_code").isNotNull()))
    latest = latest_per_key(coded, ["area_id", "industry_code", "year_month"], cluster_by=CELL_CLUSTER)
    return latest.select("area_id", "industry_code", "year_month",
                         thousands_exact("value").alias("employed_persons"))


def industry_fact(tables: Tables) -> DataFrame:
    """fact_employment_by_industry_monthly."""
    stored = tables.stored("fact_employment_by_industry_monthly")
    if stored is not None:
        return stored
    return industry_cells_latest(tables).filter(F.col("employed_persons").isNotNull())


def ingest_industry_facts(spark, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly employed persons per area and industry code."""
    return store_fact(as_tables(spark, base_dir), "fact_employment_by_industry_monthly", out_dir)


def population_cells_latest(tables: Tables) -> DataFrame:
    cells = clean_feed_cells(tables, ["population"]).filter(F.col("label") == POPULATION_LABEL)
    return cells.select("area_id", "year_month", F.col("value").cast("bigint").alias("total_pop"))


def population_fact(tables: Tables) -> DataFrame:
    """fact_population_monthly: total resident population, whole persons."""
    stored = tables.stored("fact_population_monthly")
    if stored is not None:
        return stored
    return population_cells_latest(tables).filter(F.col("total_pop").isNotNull())


def ingest_population_facts(spark, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly resident population per area."""
    return store_fact(as_tables(spark, base_dir), "fact_population_monthly", out_dir)


def insurance_latest(tables: Tables) -> DataFrame:
    """Latest delivery per area-month of the three insurance counts (before dropping)."""
    if tables.cells is not None:
        counts = clean_feed_cells(tables, ["insurance"]).groupBy("area_id", "year_month").agg(
            *[_pick(label).alias(name) for name, label in INSURANCE_COUNTS.items()])
        return counts.select("area_id", "year_month", *[F.col(name).try_cast("bigint").alias(name) for name in INSURANCE_COUNTS])
    staged = staged_insurance(tables).filter(
        F.col("area_id").isNotNull() & F.col("year_month").isNotNull())
    staged = staged.join(area_ids(tables), "area_id", "left_semi")
    return latest_per_key(staged, ["area_id", "year_month"],
                          values=["insured_count", "new_insured", "terminated_insured"],
                          cluster_by=CELL_CLUSTER).drop("loaded_at")


def insurance_fact(tables: Tables) -> DataFrame:
    """fact_employment_insurance: insured stock required, missing flows become 0."""
    stored = tables.stored("fact_employment_insurance")
    if stored is not None:
        return stored
    latest = insurance_latest(tables).filter(F.col("insured_count").isNotNull())
    return latest.select(
        "area_id", "year_month", "insured_count",
        F.coalesce("new_insured", F.lit(0)).cast("bigint").alias("new_insured"),
        F.coalesce("terminated_insured", F.lit(0)).cast("bigint").alias("terminated_insured"))


def ingest_insurance_facts(spark, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly insured workers, new and terminated insurance per area."""
    return store_fact(as_tables(spark, base_dir), "fact_employment_insurance", out_dir)


def _coded_cells(tables: Tables, feed: str, domain: str, id_col: str) -> DataFrame:
    # the code list is a fixed reference table of ten rows: broadcast
    codes = (tables["label_code"].filter(F.col("domain") == domain)
             .select(F.col("label"), F.col("code").cast("int").alias(id_col)).distinct())
    cells = clean_feed_cells(tables, [feed]).join(F.broadcast(codes), "label")
    return cells.select("area_id", id_col, "year_month",
                        thousands_exact("value").alias("employed_count"))


def education_cells_latest(tables: Tables) -> DataFrame:
    return _coded_cells(tables, "education", "education", "education_id")


def education_fact(tables: Tables) -> DataFrame:
    """fact_employment_by_education: the four levels only, no 'Total' row."""
    stored = tables.stored("fact_employment_by_education")
    if stored is not None:
        return stored
    return education_cells_latest(tables).filter(F.col("employed_count").isNotNull())


def ingest_education_facts(spark, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly employed persons per area and education level."""
    return store_fact(as_tables(spark, base_dir), "fact_employment_by_education", out_dir)


def age_cells_latest(tables: Tables) -> DataFrame:
    return _coded_cells(tables, "age", "age", "age_group_id")


def age_fact(tables: Tables) -> DataFrame:
    """fact_employment_by_age: the six bands only, overlapping subtotals dropped."""
    stored = tables.stored("fact_employment_by_age")
    if stored is not None:
        return stored
    return age_cells_latest(tables).filter(F.col("employed_count").isNotNull())


def ingest_age_facts(spark, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly employed persons per area and age band."""
    return store_fact(as_tables(spark, base_dir), "fact_employment_by_age", out_dir)


FACT_BUILDERS = {
    "fact_unemployment_monthly": survey_fact,
    "fact_employment_by_industry_monthly": industry_fact,
    "fact_population_monthly": population_fact,
    "fact_employment_insurance": insurance_fact,
    "fact_employment_by_education": education_fact,
    "fact_employment_by_age": age_fact,
}
# The dimension that lists the values of a fact's own code column.
CODE_DIMENSIONS = {
    "fact_employment_by_industry_monthly": ("industry_code", "dim_industry", industry_dimension),
    "fact_employment_by_education": ("education_id", "dim_education", education_dimension),
    "fact_employment_by_age": ("age_group_id", "dim_age_group", age_dimension),
}


def store_fact(tables: Tables, name: str, out_dir: str | None = None) -> DataFrame:
    """Build one fact and replace its table below ``out_dir``, once its keys are unique and
    stand in the dimensions. A fact read from a stored star schema is only returned."""
    fact = FACT_BUILDERS[name](tables).select(*FACT_COLUMNS[name])
    if tables.star_dir:
        return fact
    parents = {"area_id": ("dim_area", area_dimension(tables))}
    if name in CODE_DIMENSIONS:
        column, dimension, build = CODE_DIMENSIONS[name]
        parents[column] = (dimension, build(tables))
    return store_table(tables.spark, name, fact, FACT_KEYS[name], out_dir or shared_dir(tables.spark, "star"), parents)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB): the six facts over the cell and dimension CTEs.

THOUSANDS_SQL = "CAST(trunc(CAST({c} AS DECIMAL(27,9)) * 1000) AS BIGINT)"


def _survey_pick(label: str) -> str:
    return f"max(CASE WHEN label = '{label}' THEN value END)"


FACT_CTES_SQL = (
    CELL_CTES_SQL + ",\n" + DIMENSION_CTES_SQL + ",\n"
    "survey_wide AS (SELECT area_id, year_month, "
    + _survey_pick(RATE_LABEL) + " AS unemployment_rate, "
    + ", ".join(THOUSANDS_SQL.replace("{c}", _survey_pick(label)) + f" AS {name}"
                for name, label in SURVEY_THOUSANDS.items())
    + " FROM clean WHERE feed = 'survey' GROUP BY area_id, year_month),\n"
    "survey_fact AS (SELECT * FROM survey_wide WHERE unemployment_rate IS NOT NULL),\n"
    "industry_coded AS (SELECT *, regexp_extract(label, '^([A-U]) (.+)$', 1) AS industry_code FROM clean "
    "WHERE feed = 'industry' AND regexp_matches(label, '^([A-U]) (.+)$')),\n"
    "industry_latest AS (SELECT area_id, industry_code, year_month, max(value) AS value FROM ("
    "SELECT *, max(loaded_at) OVER (PARTITION BY area_id, industry_code, year_month) AS last_load "
    "FROM industry_coded) WHERE loaded_at = last_load GROUP BY area_id, industry_code, year_month),\n"
    "industry_fact AS (SELECT area_id, industry_code, year_month, "
    + THOUSANDS_SQL.replace("{c}", "value") + " AS employed_persons FROM industry_latest WHERE value IS NOT NULL),\n"
    f"population_fact AS (SELECT area_id, year_month, CAST(trunc(value) AS BIGINT) AS total_pop FROM clean "
    f"WHERE feed = 'population' AND label = '{POPULATION_LABEL}' AND value IS NOT NULL),\n"
    "insurance_parsed AS (SELECT loaded_at, "
    + AREA_ID_SQL.replace("{c}", "area_code") + " AS area_id, "
    + YEAR_MONTH_SQL.replace("{c}", "period_text") + " AS year_month, "
    + INTEGER_SQL.replace("{c}", "insured_text") + " AS insured_count, "
    + INTEGER_SQL.replace("{c}", "new_text") + " AS new_insured, "
    + INTEGER_SQL.replace("{c}", "terminated_text") + " AS terminated_insured FROM insurance_cells),\n"
    "insurance_latest AS (SELECT area_id, year_month, max(insured_count) AS insured_count, "
    "max(new_insured) AS new_insured, max(terminated_insured) AS terminated_insured FROM ("
    "SELECT *, max(loaded_at) OVER (PARTITION BY area_id, year_month) AS last_load FROM insurance_parsed "
    "WHERE area_id IN (SELECT area_id FROM known_area) AND year_month IS NOT NULL) "
    "WHERE loaded_at = last_load GROUP BY area_id, year_month),\n"
    "insurance_fact AS (SELECT area_id, year_month, insured_count, coalesce(new_insured, 0) AS new_insured, "
    "coalesce(terminated_insured, 0) AS terminated_insured FROM insurance_latest WHERE insured_count IS NOT NULL),\n"
    "education_fact AS (SELECT c.area_id, l.code AS education_id, c.year_month, "
    + THOUSANDS_SQL.replace("{c}", "c.value") + " AS employed_count FROM clean c JOIN (SELECT DISTINCT * FROM label_code) l "
    "ON l.domain = 'education' AND l.label = c.label WHERE c.feed = 'education' AND c.value IS NOT NULL),\n"
    "age_fact AS (SELECT c.area_id, l.code AS age_group_id, c.year_month, "
    + THOUSANDS_SQL.replace("{c}", "c.value") + " AS employed_count FROM clean c JOIN (SELECT DISTINCT * FROM label_code) l "
    "ON l.domain = 'age' AND l.label = c.label WHERE c.feed = 'age' AND c.value IS NOT NULL)"
)
SURVEY_FACT_SQL = f"WITH {FACT_CTES_SQL} SELECT * FROM survey_fact"
INDUSTRY_FACT_SQL = f"WITH {FACT_CTES_SQL} SELECT * FROM industry_fact"
POPULATION_FACT_SQL = f"WITH {FACT_CTES_SQL} SELECT * FROM population_fact"
INSURANCE_FACT_SQL = f"WITH {FACT_CTES_SQL} SELECT * FROM insurance_fact"
EDUCATION_FACT_SQL = f"WITH {FACT_CTES_SQL} SELECT * FROM education_fact"
AGE_FACT_SQL = f"WITH {FACT_CTES_SQL} SELECT * FROM age_fact"
