"""Indicator analytics over the star schema.

Growth, volatility, concentration, recovery, participation, share and
seasonality indicators. Thresholds and periods are parameters (defaults are
the published labour-market settings); every band tests the unrounded value
with strict comparisons.

Plans aggregate first: the month-level facts are reduced per (entity,
category[, year]) with partial (map-side) aggregation before any further
shuffle, so later windows and joins run on small aggregated data. Area names
are joined last, onto the aggregated result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions.bands import case_bands
from monthwise.functions.text import month_of, year_of
from monthwise.operators.ranking import top_k
from monthwise.operators.yearly import yearly_growth
from monthwise.plans.dimensions import (
    age_dimension,
    area_dimension,
    education_dimension,
    industry_dimension,
)
from monthwise.plans.facts import (
    FACT_CTES_SQL,
    age_fact,
    education_fact,
    industry_fact,
    insurance_fact,
    population_fact,
    survey_fact,
)
from monthwise.plans.screening import IMPLAUSIBLE_CASE, implausible
from monthwise.sources.tables import Tables, as_tables

# Band rules as (comparison, threshold, label); the first rule that holds wins.
VOLATILITY_BANDS = [(">", 0.5, "high"), (">", 0.3, "medium")]
DIVERSIFICATION_BANDS = [(">", 0.9, "very diversified"), (">", 0.85, "diversified")]
GROWTH_BANDS = [(">", 5, "high growth"), (">", 2, "growth"), (">", -2, "stable")]
HEALTH_BANDS = [("<", 2.5, "good"), ("<", 3.5, "fair")]
TREND_BANDS = [(">", 3, "fast increase"), (">", 0, "increase"), (">", -3, "decrease")]
YOUTH_BANDS = [(">", 20, "strong"), (">", 15, "fair")]
TERTIARY_BANDS = [(">", 50, "high"), (">", 30, "medium")]
BALANCE_BANDS = [(">", 0.75, "very balanced"), (">", 0.65, "balanced")]
VITALITY_BANDS = [(">", 5, "active"), (">", 3, "moderate")]
SENIOR_BANDS = [(">", 30, "high"), (">", 20, "medium")]
RECOVERY_BANDS = [(">", 0.05, "strong recovery"), (">", 0, "recovery")]
# Calendar months with seasonal hiring peaks and slack months.
PEAK_MONTHS = (3, 4, 9, 10)
SLACK_MONTHS = (1, 2, 12)


def _pct(num: Column, den: Column) -> Column:
    """num * 100 / den, NULL when den is 0 or NULL."""
    return F.try_divide(num * F.lit(100.0), den)


def since(df: DataFrame, start: str | None, end: str | None = None) -> DataFrame:
    """Months in [start, end]; 'yyyy-MM' text order equals time order.

    A stored fact carries its ``year`` partition column; the matching year
    bounds are added so that Spark skips the partitions outside the range.
    """
    has_year = "year" in df.columns
    if start:
        df = df.filter(F.col("year_month") >= start)
        if has_year:
            df = df.filter(F.col("year") >= int(start[:4]))
    if end:
        df = df.filter(F.col("year_month") <= end)
        if has_year:
            df = df.filter(F.col("year") <= int(end[:4]))
    return df


def with_year(df: DataFrame) -> DataFrame:
    """The year of each month. A stored fact has it as its partition column, so that a test on it skips other years."""
    return df if "year" in df.columns else df.withColumn("year", year_of("year_month"))


def with_area_names(df: DataFrame, tables: Tables) -> DataFrame:
    names = area_dimension(tables).select("area_id", "area_name")
    return df.join(names, "area_id", "left")


def level_means(fact: DataFrame, keys: list[str], measure: str, start: str | None) -> DataFrame:
    """Mean of ``measure`` per keys over the months since ``start``."""
    return since(fact, start).groupBy(*keys).agg(F.avg(measure).alias("mean"))


def concentration_complement(means: DataFrame, entity: str, name: str) -> DataFrame:
    """1 - sum of squared shares of each entity's category means (1 - HHI).

    sum(share^2) = sum(mean^2) / total^2, so one aggregate per entity suffices
    (no window or self-join for the total). Entities whose total is 0 are left out.
    """
    agg = means.groupBy(entity).agg(F.sum("mean").alias("_total"),
                                    F.sum(F.col("mean") * F.col("mean")).alias("_sq"))
    agg = agg.filter(F.col("_total") != 0)
    return agg.select(entity, (F.lit(1.0) - F.col("_sq") / (F.col("_total") * F.col("_total"))).alias(name))


def target_share(means: DataFrame, entity: str, category: str, target_rule: Column) -> DataFrame:
    """Per entity: sum of means of categories matching ``target_rule``, total over all
    categories, and whether any category matched."""
    return means.groupBy(entity).agg(
        F.sum(F.when(target_rule, F.col("mean"))).alias("target"),
        F.sum("mean").alias("total"),
        F.max(target_rule).alias("has_target"))


# --------------------------------------------------------------------- growth

def growth_contribution(fact: DataFrame, names: DataFrame, start: str = "2020-01",
                        min_obs: int = 10, k: int = 5) -> DataFrame:
    """Per category the number, mean and sum of year-over-year changes of the
    yearly mean over (entity, category); top k by total change."""
    yearly = with_year(since(fact, start)).groupBy("area_id", "industry_code", "year").agg(
        F.avg("employed_persons").alias("mean"))
    changes = yearly_growth(yearly, ["area_id", "industry_code"], "year", "mean",
                            percent=False, positive_base=False).filter(F.col("growth").isNotNull())
    per_code = changes.groupBy("industry_code").agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg("growth").alias("avg_employment_change"),
        F.sum("growth").alias("total_employment_change")).filter(F.col("observations") >= min_obs)
    # totals rounded to 1e-6 persons for ordering, so float summation order cannot split a tie
    order = [F.round("total_employment_change", 6).desc(), F.col("industry_code")]
    best = top_k(per_code, order, k)
    return (best.join(names, "industry_code", "left")
            .select("industry_code", "industry_name", "observations", "avg_employment_change",
                    "total_employment_change")
            .orderBy(*order))


def industry_growth_contribution(spark, base_dir: str, start: str = "2020-01",
                                 min_obs: int = 10, k: int = 5) -> DataFrame:
    """Industries whose year-over-year change in employed persons, summed over
    areas and years, is largest."""
    t = as_tables(spark, base_dir)
    return growth_contribution(industry_fact(t), industry_dimension(t), start, min_obs, k)


def category_growth(fact: DataFrame, category: str, measure: str, start: str | None,
                    min_years: int) -> DataFrame:
    """Per category the mean yearly percent growth of the yearly mean over all
    entity-month rows, and the number of years with a positive prior-year mean."""
    yearly = with_year(since(fact, start)).groupBy(category, "year").agg(F.avg(measure).alias("mean"))
    growth = yearly_growth(yearly, [category], "year", "mean").filter(F.col("growth").isNotNull())
    return (growth.groupBy(category).agg(F.avg("growth").alias("avg_growth_rate"),
                                         F.count(F.lit(1)).alias("years_measured"))
            .filter(F.col("years_measured") >= min_years))


def industry_growth_rate(spark, base_dir: str, start: str = "2022-01", min_years: int = 2,
                         k: int = 10) -> DataFrame:
    """Fastest-growing industries by mean year-over-year percent growth of yearly
    mean employment."""
    t = as_tables(spark, base_dir)
    per_code = category_growth(industry_fact(t), "industry_code", "employed_persons", start, min_years)
    per_code = per_code.withColumn("growth_status", case_bands("avg_growth_rate", GROWTH_BANDS, "decline"))
    order = [F.round("avg_growth_rate", 9).desc(), F.col("industry_code")]
    best = top_k(per_code, order, k)
    return (best.join(industry_dimension(t), "industry_code", "left")
            .select("industry_code", "industry_name", "avg_growth_rate", "years_measured", "growth_status")
            .orderBy(*order))


def education_growth_trend(spark, base_dir: str, start: str = "2020-01", min_years: int = 2) -> DataFrame:
    """Per education level mean yearly percent growth of mean employed persons."""
    t = as_tables(spark, base_dir)
    per_level = category_growth(education_fact(t), "education_id", "employed_count", start, min_years)
    return (per_level.join(F.broadcast(education_dimension(t)), "education_id", "left")
            .select("education_id", "education_name", "avg_growth_rate", "years_measured",
                    case_bands("avg_growth_rate", TREND_BANDS, "fast decrease").alias("trend_status"))
            .orderBy("education_id"))


def insurance_coverage_trend(spark, base_dir: str, start: str = "2020-01", min_years: int = 2) -> DataFrame:
    """Per area mean insured workers and mean yearly percent growth of insured workers."""
    t = as_tables(spark, base_dir)
    yearly = with_year(since(insurance_fact(t), start)).groupBy("area_id", "year").agg(
        F.avg("insured_count").alias("mean"))
    growth = yearly_growth(yearly, ["area_id"], "year", "mean").filter(F.col("growth").isNotNull())
    per_area = (growth.groupBy("area_id").agg(
        F.avg("mean").alias("avg_insured_count"),
        F.avg("growth").alias("avg_growth_rate"),
        F.count(F.lit(1)).alias("years")).filter(F.col("years") >= min_years))
    return (with_area_names(per_area, t)
            .select("area_id", "area_name", "avg_insured_count", "avg_growth_rate", "years",
                    case_bands("avg_growth_rate", TREND_BANDS, "fast decrease").alias("trend_status")))


# ----------------------------------------------------------------- volatility

def rate_volatility_bands(spark, base_dir: str, start: str = "2020-01") -> DataFrame:
    """Per area mean, population spread and range of the monthly unemployment rate."""
    t = as_tables(spark, base_dir)
    rate = F.col("unemployment_rate")
    per_area = since(survey_fact(t), start).groupBy("area_id").agg(
        F.avg(rate).alias("avg_rate"),
        F.coalesce(F.stddev_pop(rate), F.lit(0.0)).alias("std_rate"),
        (F.max(rate) - F.min(rate)).alias("rate_range"))
    return (with_area_names(per_area, t)
            .select("area_id", "area_name", "avg_rate", "std_rate", "rate_range",
                    case_bands("std_rate", VOLATILITY_BANDS, "stable").alias("volatility_level")))


def employment_health_bands(spark, base_dir: str, start: str = "2020-01") -> DataFrame:
    """Per area mean rate, mean employed persons and rate volatility, with a
    lower-is-better health band."""
    t = as_tables(spark, base_dir)
    rate = F.col("unemployment_rate")
    per_area = since(survey_fact(t), start).groupBy("area_id").agg(
        F.avg(rate).alias("avg_rate"),
        F.avg("employed_persons").alias("avg_employed"),
        F.coalesce(F.stddev_pop(rate), F.lit(0.0)).alias("rate_volatility"))
    return (with_area_names(per_area, t)
            .select("area_id", "area_name", "avg_rate", "avg_employed", "rate_volatility",
                    case_bands("avg_rate", HEALTH_BANDS, "watch").alias("employment_health")))


def seasonal_month_profile(spark, base_dir: str, start: str = "2020-01") -> DataFrame:
    """Per calendar month mean employed persons and mean rate over all area-month rows."""
    t = as_tables(spark, base_dir)
    per_month = (since(survey_fact(t), start).withColumn("month", month_of("year_month"))
                 .groupBy("month").agg(F.avg("employed_persons").alias("avg_employed"),
                                       F.avg("unemployment_rate").alias("avg_rate")))
    pattern = (F.when(F.col("month").isin(*PEAK_MONTHS), "peak")
               .when(F.col("month").isin(*SLACK_MONTHS), "slack").otherwise("normal"))
    return per_month.select("month", "avg_employed", "avg_rate",
                            pattern.alias("seasonal_pattern")).orderBy("month")


# ------------------------------------------------------------- concentration

def industry_diversification_index(spark, base_dir: str, start: str = "2023-01") -> DataFrame:
    """Per area one minus the concentration of employment across industries."""
    t = as_tables(spark, base_dir)
    means = level_means(industry_fact(t), ["area_id", "industry_code"], "employed_persons", start)
    index = concentration_complement(means, "area_id", "diversification_index")
    return (with_area_names(index, t)
            .select("area_id", "area_name", "diversification_index",
                    case_bands("diversification_index", DIVERSIFICATION_BANDS, "concentrated")
                    .alias("diversification_level")))


def age_balance_index(spark, base_dir: str, start: str = "2023-01") -> DataFrame:
    """Per area one minus the concentration of employment across age bands."""
    t = as_tables(spark, base_dir)
    means = level_means(age_fact(t), ["area_id", "age_group_id"], "employed_count", start)
    index = concentration_complement(means, "area_id", "balance_index")
    return (with_area_names(index, t)
            .select("area_id", "area_name", "balance_index",
                    case_bands("balance_index", BALANCE_BANDS, "unbalanced").alias("balance_status")))


def industry_concentration_trend(spark, base_dir: str, start: str = "2017-01") -> DataFrame:
    """Per area and year the industry diversification index (1 - HHI of the
    yearly mean employment per industry), to follow concentration over time."""
    t = as_tables(spark, base_dir)
    yearly = with_year(since(industry_fact(t), start))
    means = yearly.groupBy("area_id", "year", "industry_code").agg(F.avg("employed_persons").alias("mean"))
    agg = means.groupBy("area_id", "year").agg(F.sum("mean").alias("_total"),
                                               F.sum(F.col("mean") * F.col("mean")).alias("_sq"),
                                               F.count(F.lit(1)).alias("industries"))
    index = (agg.filter(F.col("_total") != 0)
             .select("area_id", "year", "industries",
                     (F.lit(1.0) - F.col("_sq") / (F.col("_total") * F.col("_total"))).alias("diversification_index")))
    return (with_area_names(index, t)
            .select("area_id", "area_name", F.col("year").cast("int"), "industries", "diversification_index",
                    case_bands("diversification_index", DIVERSIFICATION_BANDS, "concentrated")
                    .alias("diversification_level")))


# ---------------------------------------------------------------------- shares

def youth_employment_share(spark, base_dir: str, start: str = "2023-01", target_band: int = 2) -> DataFrame:
    """Per area share of one age band (default 20-29) in employment summed over bands."""
    t = as_tables(spark, base_dir)
    means = level_means(age_fact(t), ["area_id", "age_group_id"], "employed_count", start)
    shares = target_share(means, "area_id", "age_group_id", F.col("age_group_id") == target_band)
    shares = shares.filter(F.col("has_target") & (F.col("total") > 0))
    shares = shares.withColumn("age_group_id", F.lit(target_band))
    share = _pct(F.col("target"), F.col("total"))
    return (with_area_names(shares, t).join(F.broadcast(age_dimension(t)), "age_group_id", "left")
            .withColumnRenamed("age_group_name", "band_name")
            .select("area_id", "area_name", "band_name", F.col("target").alias("avg_employed"),
                    share.alias("employment_share"),
                    case_bands(share, YOUTH_BANDS, "weak").alias("youth_status")))


def tertiary_employment_share(spark, base_dir: str, start: str = "2023-01", target_level: int = 4) -> DataFrame:
    """Per area share of one education level (default tertiary) in employment."""
    t = as_tables(spark, base_dir)
    means = level_means(education_fact(t), ["area_id", "education_id"], "employed_count", start)
    shares = target_share(means, "area_id", "education_id", F.col("education_id") == target_level)
    shares = shares.filter(F.col("has_target") & (F.col("total") > 0))
    shares = shares.withColumn("education_id", F.lit(target_level))
    share = _pct(F.col("target"), F.col("total"))
    return (with_area_names(shares, t).join(F.broadcast(education_dimension(t)), "education_id", "left")
            .select("area_id", "area_name", "education_name", F.col("target").alias("avg_employed"),
                    share.alias("employment_share"),
                    case_bands(share, TERTIARY_BANDS, "low").alias("education_status")))


def senior_employment_share(spark, base_dir: str, start: str = "2023-01", min_band: int = 5) -> DataFrame:
    """Per area share of the age bands from ``min_band`` up (default 50 and over)."""
    t = as_tables(spark, base_dir)
    means = level_means(age_fact(t), ["area_id", "age_group_id"], "employed_count", start)
    shares = target_share(means, "area_id", "age_group_id", F.col("age_group_id") >= min_band)
    shares = shares.filter(F.col("has_target") & (F.col("total") > 0))
    share = _pct(F.col("target"), F.col("total"))
    return (with_area_names(shares, t)
            .select("area_id", "area_name", F.col("target").alias("senior_employed"),
                    F.col("total").alias("total_employed"), share.alias("senior_share"),
                    case_bands(share, SENIOR_BANDS, "low").alias("senior_status")))


# ------------------------------------------------------------- two periods

def employment_recovery_rate(spark, base_dir: str, base_year: int = 2019, target_year: int = 2024) -> DataFrame:
    """Per area change of mean employed persons between a base and a target year."""
    t = as_tables(spark, base_dir)
    fact = with_year(survey_fact(t)).filter(F.col("year").isin(base_year, target_year))
    emp = F.col("employed_persons")
    per_area = fact.groupBy("area_id").agg(
        F.avg(F.when(F.col("year") == base_year, emp)).alias("employed_base"),
        F.avg(F.when(F.col("year") == target_year, emp)).alias("employed_target"))
    per_area = per_area.filter(F.col("employed_base").isNotNull() & F.col("employed_target").isNotNull()
                               & (F.col("employed_base") > 0))
    change = F.col("employed_target") - F.col("employed_base")
    return (with_area_names(per_area, t)
            .select("area_id", "area_name", "employed_base", "employed_target",
                    (change * F.lit(100.0) / F.col("employed_base")).alias("recovery_rate_pct"),
                    case_bands(change / F.col("employed_base"), RECOVERY_BANDS, "not recovered")
                    .alias("recovery_status")))


def participation_change(spark, base_dir: str, year_a: int = 2020, year_b: int = 2024) -> DataFrame:
    """Per area change of the yearly mean participation rate (labour force over
    population, percent) between two years."""
    t = as_tables(spark, base_dir)
    survey = with_year(survey_fact(t)).filter(F.col("year").isin(year_a, year_b))
    population = (with_year(population_fact(t)).filter(F.col("year").isin(year_a, year_b))
                  .select("area_id", "year_month", "total_pop"))
    joined = survey.join(population, ["area_id", "year_month"])
    ratio = _pct(F.col("labor_force").cast("double"), F.col("total_pop"))
    per_area = joined.groupBy("area_id").agg(
        F.avg(F.when(F.col("year") == year_a, ratio)).alias("rate_a"),
        F.avg(F.when(F.col("year") == year_b, ratio)).alias("rate_b"))
    per_area = per_area.filter(F.col("rate_a").isNotNull() & F.col("rate_b").isNotNull())
    return (with_area_names(per_area, t)
            .select("area_id", "area_name", "rate_a", "rate_b",
                    (F.col("rate_b") - F.col("rate_a")).alias("rate_change")))


def shock_recovery_time(spark, base_dir: str, shock: str = "2020-03", run: int = 3) -> DataFrame:
    """Per area how far the unemployment rate rose after a shock and when it was back.

    Each month from ``shock`` on is compared with the same calendar month of the year before
    the shock. An area has recovered with the first of ``run`` successive months that are no
    higher; a month without a comparison breaks the run. Implausible facts are left out.
    """
    start = int(shock[:4]) * 12 + int(shock[5:]) - 1
    rates = survey_fact(as_tables(spark, base_dir)).where(implausible().isNull()).select(
        "area_id", "year_month", "unemployment_rate", (year_of("year_month") * 12 + month_of("year_month") - 1 - start).alias("since"))
    # one shuffle by area serves the windows and the final aggregate
    rates = rates.where("since >= -12").repartition("area_id").withColumn("month", F.pmod("since", F.lit(12)))
    base = F.max(F.when(F.col("since") < 0, F.col("unemployment_rate"))).over(Window.partitionBy("area_id", "month"))
    excess = rates.withColumn("excess", F.round(F.col("unemployment_rate") - base, 6)).where("since >= 0 AND excess IS NOT NULL")
    ahead = Window.partitionBy("area_id").orderBy("since").rangeBetween(0, run - 1)
    per_area = excess.withColumn("back", F.count_if(F.col("excess") <= 0).over(ahead) == run).groupBy("area_id").agg(
        F.round(F.avg(F.when(F.col("since") < 12, F.col("excess"))), 6).alias("first_year_excess"),
        F.max("excess").alias("peak_excess"),
        F.max_by("year_month", F.struct("excess", -F.col("since"))).alias("peak_month"),
        F.min(F.when(F.col("back"), F.col("year_month"))).alias("recovered_month"),
        F.min(F.when(F.col("back"), F.col("since"))).cast("int").alias("months_to_recover"))
    return per_area


# ------------------------------------------------------------------ insurance

def insurance_inflow_vitality(spark, base_dir: str, start: str = "2023-01", min_months: int = 6) -> DataFrame:
    """Per area mean insured stock, mean new insured and mean monthly inflow ratio."""
    t = as_tables(spark, base_dir)
    rows = since(insurance_fact(t), start).filter(F.col("insured_count") > 0)
    per_area = rows.groupBy("area_id").agg(
        F.avg("insured_count").alias("avg_insured"),
        F.avg("new_insured").alias("avg_new_insured"),
        F.avg(_pct(F.col("new_insured").cast("double"), F.col("insured_count"))).alias("avg_new_ratio"),
        F.count(F.lit(1)).alias("months")).filter(F.col("months") >= min_months)
    return (with_area_names(per_area, t)
            .select("area_id", "area_name", "avg_insured", "avg_new_insured", "avg_new_ratio", "months",
                    case_bands("avg_new_ratio", VITALITY_BANDS, "weak").alias("market_vitality")))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB), written in the self-join form: previous year by a
# LEFT JOIN on year + 1, totals by a join to a per-entity sum.

_W = "WITH " + FACT_CTES_SQL + ",\n"
_YEAR = "CAST(substr(year_month, 1, 4) AS INTEGER)"


def _bands_sql(value: str, rules, default: str) -> str:
    parts = " ".join(f"WHEN {value} {op} {t} THEN '{label}'" for op, t, label in rules)
    return f"CASE {parts} ELSE '{default}' END"


INDUSTRY_GROWTH_CONTRIBUTION_SQL = _W + (
    "y AS (SELECT area_id, industry_code, " + _YEAR + " AS year, avg(employed_persons) AS m "
    "FROM industry_fact WHERE year_month >= '2020-01' GROUP BY 1, 2, 3),\n"
    "ch AS (SELECT c.industry_code, c.m - p.m AS change FROM y c JOIN y p ON p.area_id = c.area_id "
    "AND p.industry_code = c.industry_code AND p.year = c.year - 1),\n"
    "agg AS (SELECT industry_code, count(*) AS observations, avg(change) AS avg_employment_change, "
    "sum(change) AS total_employment_change FROM ch GROUP BY 1 HAVING count(*) >= 10)\n"
    "SELECT a.industry_code, d.industry_name, a.observations, a.avg_employment_change, a.total_employment_change "
    "FROM agg a LEFT JOIN dim_industry d USING (industry_code) "
    "ORDER BY round(total_employment_change, 6) DESC, industry_code LIMIT 5")

RATE_VOLATILITY_BANDS_SQL = _W + (
    "s AS (SELECT area_id, avg(unemployment_rate) AS avg_rate, coalesce(stddev_pop(unemployment_rate), 0) AS std_rate, "
    "max(unemployment_rate) - min(unemployment_rate) AS rate_range FROM survey_fact WHERE year_month >= '2020-01' GROUP BY 1)\n"
    "SELECT s.area_id, d.area_name, avg_rate, std_rate, rate_range, "
    + _bands_sql("std_rate", VOLATILITY_BANDS, "stable") + " AS volatility_level FROM s LEFT JOIN dim_area d USING (area_id)")

INDUSTRY_DIVERSIFICATION_INDEX_SQL = _W + (
    "m AS (SELECT area_id, industry_code, avg(employed_persons) AS m FROM industry_fact "
    "WHERE year_month >= '2023-01' GROUP BY 1, 2),\n"
    "t AS (SELECT area_id, sum(m) AS total FROM m GROUP BY 1 HAVING sum(m) <> 0),\n"
    "h AS (SELECT m.area_id, 1 - sum((m.m / t.total) * (m.m / t.total)) AS diversification_index "
    "FROM m JOIN t USING (area_id) GROUP BY 1)\n"
    "SELECT h.area_id, d.area_name, diversification_index, "
    + _bands_sql("diversification_index", DIVERSIFICATION_BANDS, "concentrated")
    + " AS diversification_level FROM h LEFT JOIN dim_area d USING (area_id)")

AGE_BALANCE_INDEX_SQL = _W + (
    "m AS (SELECT area_id, age_group_id, avg(employed_count) AS m FROM age_fact "
    "WHERE year_month >= '2023-01' GROUP BY 1, 2),\n"
    "t AS (SELECT area_id, sum(m) AS total FROM m GROUP BY 1 HAVING sum(m) <> 0),\n"
    "h AS (SELECT m.area_id, 1 - sum((m.m / t.total) * (m.m / t.total)) AS balance_index "
    "FROM m JOIN t USING (area_id) GROUP BY 1)\n"
    "SELECT h.area_id, d.area_name, balance_index, "
    + _bands_sql("balance_index", BALANCE_BANDS, "unbalanced")
    + " AS balance_status FROM h LEFT JOIN dim_area d USING (area_id)")

EMPLOYMENT_RECOVERY_RATE_SQL = _W + (
    "b AS (SELECT area_id, avg(employed_persons) AS e FROM survey_fact WHERE " + _YEAR + " = 2019 GROUP BY 1),\n"
    "g AS (SELECT area_id, avg(employed_persons) AS e FROM survey_fact WHERE " + _YEAR + " = 2024 GROUP BY 1)\n"
    "SELECT b.area_id, d.area_name, b.e AS employed_base, g.e AS employed_target, "
    "(g.e - b.e) * 100.0 / b.e AS recovery_rate_pct, "
    + _bands_sql("(g.e - b.e) / b.e", RECOVERY_BANDS, "not recovered")
    + " AS recovery_status FROM b JOIN g USING (area_id) LEFT JOIN dim_area d ON d.area_id = b.area_id "
    "WHERE b.e IS NOT NULL AND g.e IS NOT NULL AND b.e > 0")

PARTICIPATION_CHANGE_SQL = _W + (
    "r AS (SELECT s.area_id, " + _YEAR.replace("year_month", "s.year_month") + " AS year, "
    "s.labor_force * 100.0 / NULLIF(p.total_pop, 0) AS ratio FROM survey_fact s "
    "JOIN population_fact p ON p.area_id = s.area_id AND p.year_month = s.year_month),\n"
    "y AS (SELECT area_id, year, avg(ratio) AS rate FROM r GROUP BY 1, 2)\n"
    "SELECT a.area_id, d.area_name, a.rate AS rate_a, b.rate AS rate_b, b.rate - a.rate AS rate_change "
    "FROM y a JOIN y b ON a.area_id = b.area_id AND a.year = 2020 AND b.year = 2024 "
    "LEFT JOIN dim_area d ON d.area_id = a.area_id WHERE a.rate IS NOT NULL AND b.rate IS NOT NULL")

INDUSTRY_GROWTH_RATE_SQL = _W + (
    "y AS (SELECT industry_code, " + _YEAR + " AS year, avg(employed_persons) AS m FROM industry_fact "
    "WHERE year_month >= '2022-01' GROUP BY 1, 2),\n"
    "g AS (SELECT c.industry_code, (c.m - p.m) * 100.0 / p.m AS growth FROM y c JOIN y p "
    "ON p.industry_code = c.industry_code AND p.year = c.year - 1 WHERE p.m > 0),\n"
    "a AS (SELECT industry_code, avg(growth) AS avg_growth_rate, count(*) AS years_measured FROM g "
    "GROUP BY 1 HAVING count(*) >= 2)\n"
    "SELECT a.industry_code, d.industry_name, avg_growth_rate, years_measured, "
    + _bands_sql("avg_growth_rate", GROWTH_BANDS, "decline")
    + " AS growth_status FROM a LEFT JOIN dim_industry d USING (industry_code) "
    "ORDER BY round(avg_growth_rate, 9) DESC, industry_code LIMIT 10")

EMPLOYMENT_HEALTH_BANDS_SQL = _W + (
    "s AS (SELECT area_id, avg(unemployment_rate) AS avg_rate, avg(employed_persons) AS avg_employed, "
    "coalesce(stddev_pop(unemployment_rate), 0) AS rate_volatility FROM survey_fact "
    "WHERE year_month >= '2020-01' GROUP BY 1)\n"
    "SELECT s.area_id, d.area_name, avg_rate, avg_employed, rate_volatility, "
    + _bands_sql("avg_rate", HEALTH_BANDS, "watch")
    + " AS employment_health FROM s LEFT JOIN dim_area d USING (area_id)")

SEASONAL_MONTH_PROFILE_SQL = _W + (
    "m AS (SELECT CAST(substr(year_month, 6, 2) AS INTEGER) AS month, avg(employed_persons) AS avg_employed, "
    "avg(unemployment_rate) AS avg_rate FROM survey_fact WHERE year_month >= '2020-01' GROUP BY 1)\n"
    "SELECT month, avg_employed, avg_rate, CASE WHEN month IN (3, 4, 9, 10) THEN 'peak' "
    "WHEN month IN (1, 2, 12) THEN 'slack' ELSE 'normal' END AS seasonal_pattern FROM m")

INSURANCE_COVERAGE_TREND_SQL = _W + (
    "y AS (SELECT area_id, " + _YEAR + " AS year, avg(insured_count) AS m FROM insurance_fact "
    "WHERE year_month >= '2020-01' GROUP BY 1, 2),\n"
    "g AS (SELECT c.area_id, c.m, (c.m - p.m) * 100.0 / p.m AS growth FROM y c JOIN y p "
    "ON p.area_id = c.area_id AND p.year = c.year - 1 WHERE p.m > 0),\n"
    "a AS (SELECT area_id, avg(m) AS avg_insured_count, avg(growth) AS avg_growth_rate, count(*) AS years "
    "FROM g GROUP BY 1 HAVING count(*) >= 2)\n"
    "SELECT a.area_id, d.area_name, avg_insured_count, avg_growth_rate, years, "
    + _bands_sql("avg_growth_rate", TREND_BANDS, "fast decrease")
    + " AS trend_status FROM a LEFT JOIN dim_area d USING (area_id)")


def _share_sql(fact: str, cat: str, start: str, target_cond: str) -> str:
    return (
        f"m AS (SELECT area_id, {cat}, avg(employed_count) AS m FROM {fact} "
        f"WHERE year_month >= '{start}' GROUP BY 1, 2),\n"
        f"t AS (SELECT area_id, sum(m) AS total FROM m GROUP BY 1),\n"
        f"s AS (SELECT area_id, sum(m) AS target FROM m WHERE {target_cond} GROUP BY 1),\n"
        "j AS (SELECT s.area_id, s.target, t.total, s.target * 100.0 / t.total AS share "
        "FROM s JOIN t USING (area_id) WHERE t.total > 0)\n")


YOUTH_EMPLOYMENT_SHARE_SQL = _W + _share_sql("age_fact", "age_group_id", "2023-01", "age_group_id = 2") + (
    "SELECT j.area_id, d.area_name, c.name AS band_name, j.target AS avg_employed, j.share AS employment_share, "
    + _bands_sql("j.share", YOUTH_BANDS, "weak") + " AS youth_status FROM j LEFT JOIN dim_area d USING (area_id) "
    "LEFT JOIN dim_codes c ON c.domain = 'age' AND c.code = 2")

TERTIARY_EMPLOYMENT_SHARE_SQL = _W + _share_sql("education_fact", "education_id", "2023-01", "education_id = 4") + (
    "SELECT j.area_id, d.area_name, c.name AS education_name, j.target AS avg_employed, "
    "j.share AS employment_share, "
    + _bands_sql("j.share", TERTIARY_BANDS, "low") + " AS education_status FROM j LEFT JOIN dim_area d USING (area_id) "
    "LEFT JOIN dim_codes c ON c.domain = 'education' AND c.code = 4")

SENIOR_EMPLOYMENT_SHARE_SQL = _W + _share_sql("age_fact", "age_group_id", "2023-01", "age_group_id >= 5") + (
    "SELECT j.area_id, d.area_name, j.target AS senior_employed, j.total AS total_employed, "
    "j.share AS senior_share, "
    + _bands_sql("j.share", SENIOR_BANDS, "low") + " AS senior_status FROM j LEFT JOIN dim_area d USING (area_id)")

EDUCATION_GROWTH_TREND_SQL = _W + (
    "y AS (SELECT education_id, " + _YEAR + " AS year, avg(employed_count) AS m FROM education_fact "
    "WHERE year_month >= '2020-01' GROUP BY 1, 2),\n"
    "g AS (SELECT c.education_id, (c.m - p.m) * 100.0 / p.m AS growth FROM y c JOIN y p "
    "ON p.education_id = c.education_id AND p.year = c.year - 1 WHERE p.m > 0),\n"
    "a AS (SELECT education_id, avg(growth) AS avg_growth_rate, count(*) AS years_measured FROM g "
    "GROUP BY 1 HAVING count(*) >= 2)\n"
    "SELECT a.education_id, c.name AS education_name, avg_growth_rate, years_measured, "
    + _bands_sql("avg_growth_rate", TREND_BANDS, "fast decrease")
    + " AS trend_status FROM a LEFT JOIN dim_codes c ON c.domain = 'education' AND c.code = a.education_id")

INSURANCE_INFLOW_VITALITY_SQL = _W + (
    "a AS (SELECT area_id, avg(insured_count) AS avg_insured, avg(new_insured) AS avg_new_insured, "
    "avg(new_insured * 100.0 / insured_count) AS avg_new_ratio, count(*) AS months FROM insurance_fact "
    "WHERE year_month >= '2023-01' AND insured_count > 0 GROUP BY 1 HAVING count(*) >= 6)\n"
    "SELECT a.area_id, d.area_name, avg_insured, avg_new_insured, avg_new_ratio, months, "
    + _bands_sql("avg_new_ratio", VITALITY_BANDS, "weak")
    + " AS market_vitality FROM a LEFT JOIN dim_area d USING (area_id)")

INDUSTRY_CONCENTRATION_TREND_SQL = _W + (
    "m AS (SELECT area_id, " + _YEAR + " AS year, industry_code, avg(employed_persons) AS m FROM industry_fact "
    "WHERE year_month >= '2017-01' GROUP BY 1, 2, 3),\n"
    "t AS (SELECT area_id, year, sum(m) AS total, count(*) AS industries FROM m GROUP BY 1, 2 HAVING sum(m) <> 0),\n"
    "h AS (SELECT m.area_id, m.year, t.industries, 1 - sum((m.m / t.total) * (m.m / t.total)) AS diversification_index "
    "FROM m JOIN t ON t.area_id = m.area_id AND t.year = m.year GROUP BY 1, 2, 3)\n"
    "SELECT h.area_id, d.area_name, h.year, h.industries, diversification_index, "
    + _bands_sql("diversification_index", DIVERSIFICATION_BANDS, "concentrated")
    + " AS diversification_level FROM h LEFT JOIN dim_area d USING (area_id)")

# Lists the runs of months that are back at their base: such a month less its rank is the same within a run.
SHOCK_RECOVERY_TIME_SQL = _W + f"""
plausible AS (SELECT area_id, year_month, unemployment_rate AS rate,
    date_diff('month', DATE '2020-03-01', CAST(year_month || '-01' AS DATE)) AS since
  FROM survey_fact WHERE ({IMPLAUSIBLE_CASE}) IS NULL),
excess AS (SELECT n.area_id, n.year_month, n.since, round(n.rate - b.rate, 6) AS excess
  FROM plausible n JOIN plausible b ON b.area_id = n.area_id AND b.since BETWEEN -12 AND -1 AND (n.since - b.since) % 12 = 0
  WHERE n.since >= 0),
runs AS (SELECT area_id, min(since) AS first, min(year_month) AS month
  FROM (SELECT *, since - row_number() OVER (PARTITION BY area_id ORDER BY since) AS run FROM excess WHERE excess <= 0)
  GROUP BY area_id, run HAVING count(*) >= 3),
back AS (SELECT area_id, min(first) AS months_to_recover, min(month) AS recovered_month FROM runs GROUP BY area_id),
peaks AS (SELECT area_id, excess AS peak_excess, year_month AS peak_month FROM excess
  QUALIFY row_number() OVER (PARTITION BY area_id ORDER BY excess DESC, since) = 1)
SELECT area_id, round(avg(excess) FILTER (since < 12), 6) AS first_year_excess, any_value(peak_excess) AS peak_excess,
  any_value(peak_month) AS peak_month, any_value(recovered_month) AS recovered_month,
  any_value(months_to_recover) AS months_to_recover
FROM excess JOIN peaks USING (area_id) LEFT JOIN back USING (area_id) GROUP BY area_id"""
