"""Screening of the stored facts: figures that can't be true and months that never came."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthwise.functions.text import month_of, year_of
from monthwise.operators.persist import materialize
from monthwise.plans.cells import area_ids
from monthwise.plans.facts import FACT_BUILDERS, FACT_COLUMNS, FACT_CTES_SQL, survey_fact
from monthwise.session import shared_dir
from monthwise.sources.tables import as_tables


def implausible() -> Column:
    """Why an unemployment fact can't be true, the first reason that holds; NULL if it can."""
    rate, unemployed = F.col("unemployment_rate"), F.col("unemployment_level")
    force, employed = F.col("labor_force"), F.col("employed_persons")
    return (F.when((rate < 0) | (rate > 100), "rate_range")
            .when(F.abs(force - employed - unemployed) > 150, "parts_differ")
            .when(F.abs(100 * unemployed - rate * force) > 5010 + 50 * rate + 0.05 * force, "rate_differs"))


def screen_survey_facts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unemployment facts that can't be true, with the first reason that holds.

    Rates lie between 0 and 100, the labour force is the employed and the unemployed,
    and the rate follows from both, but for rounding to 0.1 thousand persons and 0.1
    percent. All other rows are written to ``out_dir`` for models and reports.
    """
    facts = survey_fact(as_tables(spark, base_dir)).select(*FACT_COLUMNS["fact_unemployment_monthly"])
    screened = materialize(spark, facts.withColumn("reason", implausible()), "screened_survey_facts")
    (screened.where("reason IS NULL").drop("reason").write.mode("overwrite")
     .parquet(out_dir or shared_dir(spark, "plausible_survey_facts")))
    return screened.where("reason IS NOT NULL")


def _month_text(number: str) -> F.Column:
    return F.format_string("%04d-%02d", F.floor(F.col(number) / 12).cast("int"), (F.col(number) % 12 + 1).cast("int"))


def delivery_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of months for which an area has no row in a fact, between the fact's first and last month.

    The months that an area has, with one before the first and one after the last month
    of the fact, are put in order; where two neighbours are apart, the months between are missing.
    """
    tables = as_tables(spark, base_dir)
    number = (year_of("year_month") * 12 + month_of("year_month") - 1).alias("month")
    present = materialize(spark, reduce(DataFrame.unionByName, [
        build(tables).select(F.lit(name).alias("fact"), "area_id", number).distinct()
        for name, build in FACT_BUILDERS.items()]), "fact_months")
    spans = present.groupBy("fact").agg(F.min("month").alias("first"), F.max("month").alias("last")).collect()
    if not spans:
        return spark.createDataFrame([], "fact string, area_id long, first_month string, last_month string, months long")
    edges = F.array(*[F.struct(F.lit(s["fact"]).alias("fact"), F.lit(m).alias("month"))
                      for s in spans for m in (s["first"] - 1, s["last"] + 1)])
    edges = area_ids(tables).select("area_id", F.explode(edges).alias("e")).select("e.fact", "area_id", "e.month")
    following = F.lead("month").over(Window.partitionBy("fact", "area_id").orderBy("month"))
    gaps = (present.unionByName(edges).withColumn("next", following).where("next > month + 1")
            .select("fact", "area_id", (F.col("month") + 1).alias("from"), (F.col("next") - 1).alias("to")))
    return gaps.select("fact", "area_id", _month_text("from").alias("first_month"), _month_text("to").alias("last_month"),
                       (F.col("to") - F.col("from") + 1).cast("bigint").alias("months"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables.
IMPLAUSIBLE_CASE = """CASE
    WHEN unemployment_rate NOT BETWEEN 0 AND 100 THEN 'rate_range'
    WHEN abs(labor_force - employed_persons - unemployment_level) > 150 THEN 'parts_differ'
    WHEN abs(100 * unemployment_level - unemployment_rate * labor_force)
        > 5010 + 50 * unemployment_rate + labor_force / 20 THEN 'rate_differs' END"""
SCREEN_SURVEY_FACTS_SQL = f"""WITH {FACT_CTES_SQL}
SELECT * FROM (SELECT *, {IMPLAUSIBLE_CASE} AS reason FROM survey_fact) WHERE reason IS NOT NULL"""

_FACT_SOURCES = {
    "fact_unemployment_monthly": "survey_fact",
    "fact_employment_by_industry_monthly": "industry_fact",
    "fact_population_monthly": "population_fact",
    "fact_employment_insurance": "insurance_fact",
    "fact_employment_by_education": "education_fact",
    "fact_employment_by_age": "age_fact",
}
# Lists every expected month and groups the missing ones: a missing month less its rank is the same within a run.
DELIVERY_GAPS_SQL = "WITH " + FACT_CTES_SQL + ",\npresent AS (" + " UNION ALL ".join(
    f"SELECT DISTINCT '{name}' AS fact, area_id, CAST(year_month || '-01' AS DATE) AS m FROM {source}"
    for name, source in _FACT_SOURCES.items()) + """),
months AS (SELECT fact, CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS m FROM present GROUP BY fact),
missing AS (SELECT fact, area_id, m, date_diff('month', DATE '2000-01-01', m)
        - row_number() OVER (PARTITION BY fact, area_id ORDER BY m) AS run
    FROM (SELECT fact, area_id, m FROM months, known_area) ANTI JOIN present USING (fact, area_id, m))
SELECT fact, area_id, strftime(min(m), '%Y-%m') AS first_month, strftime(max(m), '%Y-%m') AS last_month, count(*) AS months
FROM missing GROUP BY fact, area_id, run"""
