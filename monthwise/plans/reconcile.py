"""Cross-fact reconciliation: survey employed persons against detail sums.

The survey total and every detail fact are hash-partitioned by (area_id,
year_month) when they are ingested, so the per-area-month detail sum and the
join to the survey run without a further shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.functions.text import clean_label, parse_number, period_year_month, thousands_exact
from monthwise.plans.cells import LABEL_SQL, NUMBER_SQL, YEAR_MONTH_SQL
from monthwise.operators.latest import latest_per_key
from monthwise.operators.ranking import top_k
from monthwise.plans.dimensions import area_dimension, province_lookup
from monthwise.plans.facts import FACT_CTES_SQL, SURVEY_THOUSANDS, age_fact, education_fact, industry_fact, survey_fact
from monthwise.plans.indicators import with_area_names
from monthwise.sources.tables import Tables, as_tables

KEY = ["area_id", "year_month"]
# comparison name -> (detail fact builder, detail measure)
DETAILS = {
    "Industry vs Unemployment": (industry_fact, "employed_persons"),
    "Education vs Unemployment": (education_fact, "employed_count"),
    "Age vs Unemployment": (age_fact, "employed_count"),
}


def detail_pairs(total: DataFrame, detail: DataFrame, measure: str) -> DataFrame:
    """(area_id, year_month, total_employed, detail_sum) for area-months in both facts."""
    sums = detail.groupBy(*KEY).agg(F.sum(measure).cast("bigint").alias("detail_sum"))
    return (total.select(*KEY, F.col("employed_persons").alias("total_employed"))
            .join(sums, KEY))


def _diff_pct(total: str = "total_employed", detail: str = "detail_sum") -> F.Column:
    return F.try_divide(F.abs(F.col(total) - F.col(detail)) * F.lit(100.0), F.col(total))


def worst_differences(total: DataFrame, detail: DataFrame, measure: str, k: int = 50) -> DataFrame:
    """The k area-months with the largest non-zero relative difference."""
    pairs = detail_pairs(total, detail, measure).filter(F.col("total_employed").isNotNull())
    diffs = (pairs.withColumn("difference", F.col("total_employed") - F.col("detail_sum"))
             .filter(F.col("difference") != 0)
             .withColumn("difference_pct", _diff_pct()))
    order = [F.col("difference_pct").desc_nulls_last(), F.col("year_month").desc(), F.col("area_id")]
    return top_k(diffs, order, k)


def _reconcile(spark, base_dir: str, comparison: str, k: int) -> DataFrame:
    t = as_tables(spark, base_dir)
    builder, measure = DETAILS[comparison]
    worst = worst_differences(survey_fact(t), builder(t), measure, k)
    return (with_area_names(worst, t)
            .select("area_id", "area_name", "year_month", "total_employed", "detail_sum",
                    "difference", "difference_pct")
            .orderBy(F.col("difference_pct").desc_nulls_last(), F.col("year_month").desc(), "area_id"))


def reconcile_industry_total(spark, base_dir: str, k: int = 50) -> DataFrame:
    """Area-months where survey employed persons differ most from the sum over industries."""
    return _reconcile(spark, base_dir, "Industry vs Unemployment", k)


def reconcile_education_total(spark, base_dir: str, k: int = 50) -> DataFrame:
    """Area-months where survey employed persons differ most from the sum over education levels."""
    return _reconcile(spark, base_dir, "Education vs Unemployment", k)


def reconcile_age_total(spark, base_dir: str, k: int = 50) -> DataFrame:
    """Area-months where survey employed persons differ most from the sum over age bands."""
    return _reconcile(spark, base_dir, "Age vs Unemployment", k)


def agreement_summary(pairs: DataFrame, comparison: str, tolerances=(1, 5)) -> DataFrame:
    """One row: pair count and how many pairs agree within each tolerance (percent)."""
    pct = _diff_pct()
    low, high = tolerances
    return pairs.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count(F.when(pct < low, 1)).alias("within_1_pct"),
        F.count(F.when(pct < high, 1)).alias("within_5_pct"),
        F.count(F.when(pct >= high, 1)).alias("over_5_pct"),
        F.avg(pct).alias("avg_diff_pct"),
        F.max(pct).alias("max_diff_pct"),
    ).select(F.lit(comparison).alias("comparison"), "*")


def reconcile_summary(spark, base_dir: str) -> DataFrame:
    """One row per detail fact: how many area-months agree with the survey total
    within 1 and 5 percent. The survey fact is planned once and its exchange reused."""
    t = as_tables(spark, base_dir)
    total = survey_fact(t)
    rows = [agreement_summary(detail_pairs(total, builder(t), measure), name)
            for name, (builder, measure) in DETAILS.items()]
    return reduce(DataFrame.unionByName, rows)


def reported_province_employed(tables: Tables) -> DataFrame:
    """Province subtotal rows of the survey feed: latest delivered employed
    persons per (province_id, year_month)."""
    raw = tables["survey_cells"].filter(F.col("area_code").isNull())
    rows = raw.select(
        clean_label("region_label").alias("alias"),
        clean_label("metric_label").alias("label"),
        period_year_month("period_text").alias("year_month"),
        parse_number("value_text").alias("value"),
        "loaded_at",
    ).filter((F.col("label") == SURVEY_THOUSANDS["employed_persons"]) & F.col("year_month").isNotNull())
    rows = rows.join(F.broadcast(province_lookup(tables).select("alias", "province_id")), "alias")
    latest = latest_per_key(rows, ["province_id", "year_month"])
    return (latest.select("province_id", "year_month", thousands_exact("value").alias("reported"))
            .filter(F.col("reported").isNotNull()))


def reconcile_province_totals(spark, base_dir: str) -> DataFrame:
    """Compare province subtotal rows delivered in the survey feed with the sum
    of that province's areas."""
    t = as_tables(spark, base_dir)
    areas = area_dimension(t).filter(F.col("province_id").isNotNull()).select("area_id", "province_id")
    summed = (survey_fact(t).join(areas, "area_id")
              .groupBy("province_id", "year_month")
              .agg(F.sum("employed_persons").cast("bigint").alias("summed")))
    both = reported_province_employed(t).join(summed, ["province_id", "year_month"])
    diff = F.col("reported") - F.col("summed")
    return both.select(
        "province_id", "year_month", "reported", "summed", diff.alias("difference"),
        F.try_divide(F.abs(diff) * F.lit(100.0), F.col("reported")).alias("difference_pct"))


# Reference SQL (DuckDB): detail sums joined to the survey total.
def _reconcile_sql(detail_fact: str, measure: str) -> str:
    return ("WITH " + FACT_CTES_SQL + ",\n"
            f"ds AS (SELECT area_id, year_month, CAST(sum({measure}) AS BIGINT) AS detail_sum FROM {detail_fact} "
            "GROUP BY 1, 2),\n"
            "p AS (SELECT s.area_id, s.year_month, s.employed_persons AS total_employed, ds.detail_sum "
            "FROM survey_fact s JOIN ds ON ds.area_id = s.area_id AND ds.year_month = s.year_month)\n")


def _worst_sql(detail_fact: str, measure: str) -> str:
    return (_reconcile_sql(detail_fact, measure)
            + "SELECT p.area_id, d.area_name, p.year_month, total_employed, detail_sum, "
            "total_employed - detail_sum AS difference, "
            "abs(total_employed - detail_sum) * 100.0 / NULLIF(total_employed, 0) AS difference_pct "
            "FROM p LEFT JOIN dim_area d USING (area_id) "
            "WHERE total_employed IS NOT NULL AND total_employed - detail_sum <> 0 "
            "ORDER BY difference_pct DESC NULLS LAST, year_month DESC, area_id LIMIT 50")


RECONCILE_INDUSTRY_TOTAL_SQL = _worst_sql("industry_fact", "employed_persons")
RECONCILE_EDUCATION_TOTAL_SQL = _worst_sql("education_fact", "employed_count")
RECONCILE_AGE_TOTAL_SQL = _worst_sql("age_fact", "employed_count")


def _summary_branch(name: str, detail_fact: str, measure: str) -> str:
    return (f"SELECT '{name}' AS comparison, count(*) AS total_records, "
            "count(CASE WHEN pct < 1 THEN 1 END) AS within_1_pct, count(CASE WHEN pct < 5 THEN 1 END) AS within_5_pct, "
            "count(CASE WHEN pct >= 5 THEN 1 END) AS over_5_pct, avg(pct) AS avg_diff_pct, max(pct) AS max_diff_pct "
            f"FROM (SELECT abs(s.employed_persons - ds.detail_sum) * 100.0 / NULLIF(s.employed_persons, 0) AS pct "
            f"FROM survey_fact s JOIN (SELECT area_id, year_month, sum({measure}) AS detail_sum FROM {detail_fact} "
            "GROUP BY 1, 2) ds ON ds.area_id = s.area_id AND ds.year_month = s.year_month)")


RECONCILE_SUMMARY_SQL = ("WITH " + FACT_CTES_SQL + "\n" + " UNION ALL ".join([
    _summary_branch("Industry vs Unemployment", "industry_fact", "employed_persons"),
    _summary_branch("Education vs Unemployment", "education_fact", "employed_count"),
    _summary_branch("Age vs Unemployment", "age_fact", "employed_count"),
]))

RECONCILE_PROVINCE_TOTALS_SQL = (
    "WITH " + FACT_CTES_SQL + ",\n"
    "rp AS (SELECT pa.province_id, " + YEAR_MONTH_SQL.replace("{c}", "period_text") + " AS year_month, "
    + NUMBER_SQL.replace("{c}", "value_text") + " AS value, loaded_at FROM survey_cells sc "
    "JOIN province_alias pa ON pa.alias = " + LABEL_SQL.replace("{c}", "sc.region_label") + " "
    "WHERE sc.area_code IS NULL AND " + LABEL_SQL.replace("{c}", "sc.metric_label")
    + " = 'Employed (thousand persons)'),\n"
    "rl AS (SELECT province_id, year_month, max(value) AS value FROM (SELECT *, max(loaded_at) OVER "
    "(PARTITION BY province_id, year_month) AS last_load FROM rp WHERE year_month IS NOT NULL) "
    "WHERE loaded_at = last_load GROUP BY 1, 2),\n"
    "reported AS (SELECT province_id, year_month, CAST(trunc(CAST(value AS DECIMAL(27,9)) * 1000) AS BIGINT) AS reported "
    "FROM rl WHERE value IS NOT NULL),\n"
    "summed AS (SELECT d.province_id, s.year_month, CAST(sum(s.employed_persons) AS BIGINT) AS summed "
    "FROM survey_fact s JOIN dim_area d USING (area_id) WHERE d.province_id IS NOT NULL GROUP BY 1, 2)\n"
    "SELECT r.province_id, r.year_month, reported, summed, reported - summed AS difference, "
    "abs(reported - summed) * 100.0 / NULLIF(reported, 0) AS difference_pct FROM reported r JOIN summed s "
    "ON s.province_id = r.province_id AND s.year_month = r.year_month")
