"""Province and national rollups, year-over-year movements and annual summaries.

Province 11 holds about a tenth of all areas; every rollup aggregates with
partial (map-side) aggregation before its shuffle, so a large province costs
one pre-aggregated row per task, not its raw rows in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions.text import year_of
from monthwise.operators.position import global_positions
from monthwise.operators.ranking import top_k_per_group
from monthwise.operators.yearly import prior_year_value
from monthwise.plans.dimensions import area_dimension
from monthwise.plans.facts import FACT_CTES_SQL, industry_fact, insurance_fact, population_fact, survey_fact
from monthwise.plans.indicators import with_year
from monthwise.sources.tables import Tables, as_tables


def _with_province(fact: DataFrame, tables: Tables) -> DataFrame:
    areas = (area_dimension(tables).filter(F.col("province_id").isNotNull())
             .select("area_id", "province_id"))
    return fact.join(areas, "area_id")


def province_monthly_rollup(spark, base_dir: str) -> DataFrame:
    """Per province and month sums of labour-force figures over areas and the
    implied unemployment rate (unemployed over labour force where both exist)."""
    t = as_tables(spark, base_dir)
    fact = _with_province(survey_fact(t), t)
    both = F.col("unemployment_level").isNotNull() & F.col("labor_force").isNotNull()
    agg = fact.groupBy("province_id", "year_month").agg(
        F.count(F.lit(1)).alias("areas"),
        F.sum("labor_force").alias("labor_force"),
        F.sum("unemployment_level").alias("unemployed"),
        F.sum("employed_persons").alias("employed_persons"),
        F.sum(F.when(both, F.col("unemployment_level"))).alias("_u"),
        F.sum(F.when(both, F.col("labor_force"))).alias("_lf"),
        F.avg("unemployment_rate").alias("mean_area_rate"))
    return (agg.join(F.broadcast(t["province"]), "province_id", "left")
            .select("province_id", "province_name", "year_month", "areas", "labor_force", "unemployed",
                    "employed_persons",
                    F.try_divide(F.col("_u") * F.lit(100.0), F.col("_lf")).alias("implied_rate"),
                    "mean_area_rate"))


def province_rate_dispersion(spark, base_dir: str) -> DataFrame:
    """Per province and month, how far the unemployment rates of its areas
    spread: areas with a rate, lowest, highest, mean, population standard
    deviation and coefficient of variation (deviation over mean, NULL for a
    zero mean). Rising dispersion means regional gaps inside a province widen.

    One partial aggregate per task before the shuffle on (province, month), so
    a province holding many areas costs one buffer row per task.
    """
    t = as_tables(spark, base_dir)
    fact = _with_province(survey_fact(t), t).filter(F.col("unemployment_rate").isNotNull())
    rate = F.col("unemployment_rate")
    agg = fact.groupBy("province_id", "year_month").agg(
        F.count(F.lit(1)).alias("areas"), F.min(rate).alias("min_rate"), F.max(rate).alias("max_rate"),
        F.avg(rate).alias("mean_rate"), F.stddev_pop(rate).alias("std_rate"))
    return (agg.join(F.broadcast(t["province"]), "province_id", "left")
            .select("province_id", "province_name", "year_month", "areas", "min_rate", "max_rate",
                    "mean_rate", "std_rate",
                    F.try_divide(F.col("std_rate"), F.col("mean_rate")).alias("rate_cv")))


def area_rank_shift(spark, base_dir: str) -> DataFrame:
    """Per province and year every area's rank by its yearly mean unemployment
    rate (1 = highest; means compared at 1e-9, ties by area_id), the rank it
    held in the same province the year before and the change
    (``prior_rank - rate_rank``: positive when the area moved towards the top).

    Month rows are reduced to one row per (area, year) before any shuffle. The rank
    is the distance to the first area of the province and year in one order of all
    rows, so a large province is sorted by many tasks. The prior rank is a range
    frame of exactly one calendar year, so a missing year leaves it NULL.
    """
    t = as_tables(spark, base_dir)
    fact = _with_province(survey_fact(t), t).filter(F.col("unemployment_rate").isNotNull())
    yearly = fact.groupBy("province_id", "area_id", year_of("year_month").alias("year")).agg(
        F.count(F.lit(1)).alias("months"), F.avg("unemployment_rate").alias("mean_rate"))
    placed = global_positions(yearly.withColumn("_falling", -F.round("mean_rate", 9)),
                              "province_id", "year", "_falling", "area_id")
    first = placed.groupBy("province_id", "year").agg(F.min("position").alias("_first"))
    ranked = placed.join(first, ["province_id", "year"]).withColumn(
        "rate_rank", (F.col("position") - F.col("_first") + 1).cast("int"))
    shifted = (ranked.withColumn("prior_rank", prior_year_value(["province_id", "area_id"], "year", "rate_rank"))
               .withColumn("rank_change", F.col("prior_rank") - F.col("rate_rank")))
    names = area_dimension(t).select("area_id", "area_name")
    return (shifted.join(names, "area_id", "left").join(F.broadcast(t["province"]), "province_id", "left")
            .select("province_id", "province_name", "area_id", "area_name", "year", "months", "mean_rate",
                    "rate_rank", "prior_rank", "rank_change"))


def national_monthly_totals(spark, base_dir: str) -> DataFrame:
    """Per month national sums over areas of the survey, insurance and population facts.

    Each fact is reduced to one row per month first; the three small results are
    stacked and folded per month, so no outer join of large inputs is needed.
    """
    t = as_tables(spark, base_dir)
    measures = ["employed_persons", "labor_force", "insured_count", "new_insured", "terminated_insured",
                "total_pop", "survey_areas", "insurance_areas", "population_areas"]

    def monthly(df: DataFrame, sums: list[str], areas: str) -> DataFrame:
        agg = df.groupBy("year_month").agg(*[F.sum(c).alias(c) for c in sums],
                                           F.count(F.lit(1)).alias(areas))
        return agg.select("year_month", *[(F.col(c) if c in sums or c == areas else F.lit(None).cast("bigint"))
                                          .cast("bigint").alias(c) for c in measures])

    stacked = reduce(DataFrame.unionByName, [
        monthly(survey_fact(t), ["employed_persons", "labor_force"], "survey_areas"),
        monthly(insurance_fact(t), ["insured_count", "new_insured", "terminated_insured"], "insurance_areas"),
        monthly(population_fact(t), ["total_pop"], "population_areas"),
    ])
    counts = {"survey_areas", "insurance_areas", "population_areas"}
    return stacked.groupBy("year_month").agg(*[
        (F.coalesce(F.max(c), F.lit(0)) if c in counts else F.max(c)).cast("bigint").alias(c) for c in measures])


def area_yoy_monthly_change(spark, base_dir: str) -> DataFrame:
    """Per area and month the change against the same month one year earlier."""
    t = as_tables(spark, base_dir)
    fact = survey_fact(t)
    cur = fact.withColumn("prior_year_month", F.concat(
        (year_of("year_month") - 1).cast("string"), F.lit("-"), F.substring("year_month", 6, 2)))
    prior = fact.select("area_id", F.col("year_month").alias("prior_year_month"),
                        F.col("unemployment_rate").alias("_prior_rate"),
                        F.col("employed_persons").alias("_prior_employed"))
    joined = cur.join(prior, ["area_id", "prior_year_month"])
    return joined.select(
        "area_id", "year_month", "prior_year_month",
        (F.col("unemployment_rate") - F.col("_prior_rate")).alias("rate_change"),
        F.try_divide((F.col("employed_persons") - F.col("_prior_employed")) * F.lit(100.0),
                     F.col("_prior_employed")).alias("employed_change_pct"))


def top_rate_movers_by_province(spark, base_dir: str, year_a: int = 2019, year_b: int = 2024,
                                k: int = 3) -> DataFrame:
    """Per province the k areas whose yearly mean unemployment rate rose most."""
    t = as_tables(spark, base_dir)
    fact = with_year(survey_fact(t)).filter(F.col("year").isin(year_a, year_b))
    rate = F.col("unemployment_rate")
    per_area = fact.groupBy("area_id").agg(
        F.avg(F.when(F.col("year") == year_a, rate)).alias("rate_a"),
        F.avg(F.when(F.col("year") == year_b, rate)).alias("rate_b"))
    per_area = per_area.filter(F.col("rate_a").isNotNull() & F.col("rate_b").isNotNull())
    dim = area_dimension(t).filter(F.col("province_id").isNotNull()).select("area_id", "area_name", "province_id")
    moved = per_area.join(dim, "area_id").withColumn("rise", F.col("rate_b") - F.col("rate_a"))
    # rank on the rise rounded to 1e-9: means summed in a different order differ
    # in the last bits, and an exact tie must fall to the area id
    ranked = top_k_per_group(moved, ["province_id"], [F.round("rise", 9).desc(), F.col("area_id")], k,
                             spread_by="area_id")
    return (ranked
            .select("province_id", F.col("rank").cast("int"), "area_id", "area_name", "rate_a", "rate_b", "rise"))


def area_rate_anomalies(spark, base_dir: str, window_months: int = 12, min_months: int = 6,
                        threshold: float = 3.0) -> DataFrame:
    """Area-months whose unemployment rate departs from the area's trailing mean
    over the previous ``window_months`` calendar months by more than
    ``threshold`` population standard deviations.

    The frame is a range over a month index (year * 12 + month), so missing
    months shrink the frame instead of reaching further back. At least
    ``min_months`` prior months and a non-zero spread are required.
    """
    t = as_tables(spark, base_dir)
    fact = survey_fact(t).withColumn(
        "_m", (year_of("year_month") * 12 + F.substring("year_month", 6, 2).cast("int")))
    w = Window.partitionBy("area_id").orderBy("_m").rangeBetween(-window_months, -1)
    rate = F.col("unemployment_rate")
    scored = fact.select("area_id", "year_month", "unemployment_rate",
                         F.avg(rate).over(w).alias("trailing_mean"),
                         F.stddev_pop(rate).over(w).alias("trailing_std"),
                         F.count(rate).over(w).alias("prior_months"))
    scored = scored.withColumn("z_score", F.try_divide(rate - F.col("trailing_mean"), F.col("trailing_std")))
    flagged = scored.filter((F.col("prior_months") >= min_months) & (F.col("trailing_std") > 0)
                            & (F.abs(F.col("z_score")) > threshold))
    names = area_dimension(t).select("area_id", "area_name")
    return flagged.join(names, "area_id", "left").select(
        "area_id", "area_name", "year_month", "unemployment_rate", "trailing_mean", "trailing_std",
        "prior_months", "z_score")


def area_annual_summary(spark, base_dir: str) -> DataFrame:
    """Per area and year yearly means across the survey, population and insurance facts."""
    t = as_tables(spark, base_dir)
    key = ["area_id", "year"]
    survey = survey_fact(t).withColumn("year", year_of("year_month")).groupBy(*key).agg(
        F.count(F.lit(1)).alias("months"), F.avg("unemployment_rate").alias("avg_rate"),
        F.avg("employed_persons").alias("avg_employed"))
    pop = population_fact(t).withColumn("year", year_of("year_month")).groupBy(*key).agg(
        F.avg("total_pop").alias("avg_pop"))
    ins = insurance_fact(t).withColumn("year", year_of("year_month")).groupBy(*key).agg(
        F.avg("insured_count").alias("avg_insured"))
    joined = survey.join(pop, key, "left").join(ins, key, "left")
    return joined.select("area_id", "year", "months", "avg_rate", "avg_employed", "avg_pop", "avg_insured",
                         F.try_divide(F.col("avg_insured"), F.col("avg_employed")).alias("coverage"))


def industry_share_by_province(spark, base_dir: str) -> DataFrame:
    """Per province and year each industry's share of employment summed over areas."""
    t = as_tables(spark, base_dir)
    fact = _with_province(industry_fact(t), t)
    monthly = fact.groupBy("province_id", "industry_code", "year_month").agg(
        F.sum("employed_persons").alias("_sum"))
    yearly = (monthly.withColumn("year", year_of("year_month"))
              .groupBy("province_id", "year", "industry_code").agg(F.avg("_sum").alias("employed")))
    total = F.sum("employed").over(Window.partitionBy("province_id", "year"))
    return yearly.select("province_id", "year", "industry_code", "employed",
                         F.try_divide(F.col("employed") * F.lit(100.0), total).alias("share_pct"))


def approx_rate_quantiles(spark, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of area unemployment rates per
    province and year (Greenwald-Khanna sketch: rank error at most n/accuracy)."""
    t = as_tables(spark, base_dir)
    fact = _with_province(survey_fact(t), t).withColumn("year", year_of("year_month"))
    return fact.groupBy("province_id", "year").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("unemployment_rate", 0.5, accuracy).alias("p50"),
        F.percentile_approx("unemployment_rate", 0.9, accuracy).alias("p90"))




# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables.
_W = "WITH " + FACT_CTES_SQL + ",\n"
_YEAR = "CAST(substr(year_month, 1, 4) AS INTEGER)"

PROVINCE_MONTHLY_ROLLUP_SQL = _W + (
    "j AS (SELECT d.province_id, s.* FROM survey_fact s JOIN dim_area d USING (area_id) "
    "WHERE d.province_id IS NOT NULL)\n"
    "SELECT j.province_id, p.province_name, year_month, count(*) AS areas, CAST(sum(labor_force) AS BIGINT) AS labor_force, "
    "CAST(sum(unemployment_level) AS BIGINT) AS unemployed, CAST(sum(employed_persons) AS BIGINT) AS employed_persons, "
    "sum(CASE WHEN unemployment_level IS NOT NULL AND labor_force IS NOT NULL THEN unemployment_level END) * 100.0 / "
    "NULLIF(sum(CASE WHEN unemployment_level IS NOT NULL AND labor_force IS NOT NULL THEN labor_force END), 0) "
    "AS implied_rate, avg(unemployment_rate) AS mean_area_rate FROM j LEFT JOIN province p USING (province_id) "
    "GROUP BY j.province_id, p.province_name, year_month")

PROVINCE_RATE_DISPERSION_SQL = _W + (
    "j AS (SELECT d.province_id, s.unemployment_rate AS r, s.year_month FROM survey_fact s "
    "JOIN dim_area d USING (area_id) WHERE d.province_id IS NOT NULL AND s.unemployment_rate IS NOT NULL),\n"
    "g AS (SELECT province_id, year_month, count(*) AS areas, min(r) AS min_rate, max(r) AS max_rate, "
    "avg(r) AS mean_rate, stddev_pop(r) AS std_rate FROM j GROUP BY 1, 2)\n"
    "SELECT g.province_id, p.province_name, year_month, areas, min_rate, max_rate, mean_rate, std_rate, "
    "std_rate / NULLIF(mean_rate, 0) AS rate_cv FROM g LEFT JOIN province p USING (province_id)")

AREA_RANK_SHIFT_SQL = _W + (
    "y AS (SELECT d.province_id, s.area_id, " + _YEAR.replace("year_month", "s.year_month") + " AS year, "
    "count(*) AS months, avg(s.unemployment_rate) AS mean_rate FROM survey_fact s JOIN dim_area d USING (area_id) "
    "WHERE d.province_id IS NOT NULL AND s.unemployment_rate IS NOT NULL GROUP BY 1, 2, 3),\n"
    "r AS (SELECT *, row_number() OVER (PARTITION BY province_id, year ORDER BY round(mean_rate, 9) DESC, area_id) "
    "AS rate_rank FROM y)\n"
    "SELECT r.province_id, p.province_name, r.area_id, d.area_name, r.year, r.months, r.mean_rate, r.rate_rank, "
    "q.rate_rank AS prior_rank, q.rate_rank - r.rate_rank AS rank_change\n"
    "FROM r LEFT JOIN r q ON q.province_id = r.province_id AND q.area_id = r.area_id AND q.year = r.year - 1\n"
    "LEFT JOIN dim_area d ON d.area_id = r.area_id LEFT JOIN province p ON p.province_id = r.province_id")

NATIONAL_MONTHLY_TOTALS_SQL = _W + (
    "s AS (SELECT year_month, CAST(sum(employed_persons) AS BIGINT) AS employed_persons, "
    "CAST(sum(labor_force) AS BIGINT) AS labor_force, count(*) AS survey_areas FROM survey_fact GROUP BY 1),\n"
    "i AS (SELECT year_month, CAST(sum(insured_count) AS BIGINT) AS insured_count, CAST(sum(new_insured) AS BIGINT) AS new_insured, "
    "CAST(sum(terminated_insured) AS BIGINT) AS terminated_insured, count(*) AS insurance_areas FROM insurance_fact GROUP BY 1),\n"
    "p AS (SELECT year_month, CAST(sum(total_pop) AS BIGINT) AS total_pop, count(*) AS population_areas "
    "FROM population_fact GROUP BY 1),\n"
    "m AS (SELECT year_month FROM s UNION SELECT year_month FROM i UNION SELECT year_month FROM p)\n"
    "SELECT m.year_month, employed_persons, labor_force, insured_count, new_insured, terminated_insured, total_pop, "
    "coalesce(survey_areas, 0) AS survey_areas, coalesce(insurance_areas, 0) AS insurance_areas, "
    "coalesce(population_areas, 0) AS population_areas FROM m LEFT JOIN s USING (year_month) "
    "LEFT JOIN i USING (year_month) LEFT JOIN p USING (year_month)")

AREA_YOY_MONTHLY_CHANGE_SQL = _W + (
    "x AS (SELECT 1)\nSELECT c.area_id, c.year_month, p.year_month AS prior_year_month, "
    "c.unemployment_rate - p.unemployment_rate AS rate_change, "
    "(c.employed_persons - p.employed_persons) * 100.0 / NULLIF(p.employed_persons, 0) AS employed_change_pct "
    "FROM survey_fact c JOIN survey_fact p ON p.area_id = c.area_id "
    "AND CAST(substr(p.year_month, 1, 4) AS INTEGER) = CAST(substr(c.year_month, 1, 4) AS INTEGER) - 1 "
    "AND substr(p.year_month, 6, 2) = substr(c.year_month, 6, 2)")

TOP_RATE_MOVERS_BY_PROVINCE_SQL = _W + (
    "a AS (SELECT area_id, avg(unemployment_rate) AS r FROM survey_fact WHERE " + _YEAR + " = 2019 GROUP BY 1),\n"
    "b AS (SELECT area_id, avg(unemployment_rate) AS r FROM survey_fact WHERE " + _YEAR + " = 2024 GROUP BY 1),\n"
    "m AS (SELECT d.province_id, a.area_id, d.area_name, a.r AS rate_a, b.r AS rate_b, b.r - a.r AS rise "
    "FROM a JOIN b USING (area_id) JOIN dim_area d ON d.area_id = a.area_id WHERE d.province_id IS NOT NULL),\n"
    "r AS (SELECT *, CAST(row_number() OVER (PARTITION BY province_id ORDER BY round(rise, 9) DESC, area_id) AS INTEGER) "
    "AS rank FROM m)\n"
    "SELECT province_id, rank, area_id, area_name, rate_a, rate_b, rise FROM r WHERE rank <= 3")

AREA_ANNUAL_SUMMARY_SQL = _W + (
    "s AS (SELECT area_id, " + _YEAR + " AS year, count(*) AS months, avg(unemployment_rate) AS avg_rate, "
    "avg(employed_persons) AS avg_employed FROM survey_fact GROUP BY 1, 2),\n"
    "p AS (SELECT area_id, " + _YEAR + " AS year, avg(total_pop) AS avg_pop FROM population_fact GROUP BY 1, 2),\n"
    "i AS (SELECT area_id, " + _YEAR + " AS year, avg(insured_count) AS avg_insured FROM insurance_fact GROUP BY 1, 2)\n"
    "SELECT s.area_id, s.year, months, avg_rate, avg_employed, avg_pop, avg_insured, "
    "avg_insured / NULLIF(avg_employed, 0) AS coverage FROM s LEFT JOIN p USING (area_id, year) "
    "LEFT JOIN i USING (area_id, year)")

INDUSTRY_SHARE_BY_PROVINCE_SQL = _W + (
    "m AS (SELECT d.province_id, f.industry_code, f.year_month, sum(f.employed_persons) AS s FROM industry_fact f "
    "JOIN dim_area d USING (area_id) WHERE d.province_id IS NOT NULL GROUP BY 1, 2, 3),\n"
    "y AS (SELECT province_id, CAST(substr(year_month, 1, 4) AS INTEGER) AS year, industry_code, avg(s) AS employed "
    "FROM m GROUP BY 1, 2, 3),\n"
    "t AS (SELECT province_id, year, sum(employed) AS total FROM y GROUP BY 1, 2)\n"
    "SELECT y.province_id, y.year, y.industry_code, y.employed, y.employed * 100.0 / NULLIF(t.total, 0) AS share_pct "
    "FROM y JOIN t USING (province_id, year)")

AREA_RATE_ANOMALIES_SQL = _W + (
    "s AS (SELECT *, CAST(substr(year_month, 1, 4) AS INTEGER) * 12 + CAST(substr(year_month, 6, 2) AS INTEGER) "
    "AS m FROM survey_fact),\n"
    "w AS (SELECT area_id, year_month, unemployment_rate, "
    "avg(unemployment_rate) OVER f AS trailing_mean, stddev_pop(unemployment_rate) OVER f AS trailing_std, "
    "count(unemployment_rate) OVER f AS prior_months FROM s "
    "WINDOW f AS (PARTITION BY area_id ORDER BY m RANGE BETWEEN 12 PRECEDING AND 1 PRECEDING))\n"
    "SELECT w.area_id, d.area_name, year_month, unemployment_rate, trailing_mean, trailing_std, prior_months, "
    "(unemployment_rate - trailing_mean) / trailing_std AS z_score FROM w LEFT JOIN dim_area d USING (area_id) "
    "WHERE prior_months >= 6 AND trailing_std > 0 AND abs((unemployment_rate - trailing_mean) / trailing_std) > 3")
