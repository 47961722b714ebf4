"""The whole analysis stage: every indicator over facts that are built once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.operators.store import stage_tables, write_tables
from monthwise.plans import indicators
from monthwise.plans.dimensions import AREA_DIMENSION_SQL
from monthwise.plans.load import star_tables
from monthwise.session import fresh_dir, shared_dir
from monthwise.sources.tables import Tables, as_tables

#: Indicators of single areas, with the names their columns have on the scorecard.
AREA_INSIGHTS = {
    indicators.rate_volatility_bands: {"std_rate": "std_rate", "volatility_level": "volatility_level"},
    indicators.industry_diversification_index: {
        "diversification_index": "diversification_index", "diversification_level": "diversification_level"},
    indicators.employment_recovery_rate: {"recovery_rate_pct": "recovery_rate_pct", "recovery_status": "recovery_status"},
    indicators.participation_change: {"rate_change": "participation_change"},
    indicators.employment_health_bands: {"avg_rate": "avg_rate", "employment_health": "employment_health"},
    indicators.insurance_coverage_trend: {"avg_growth_rate": "insured_growth", "trend_status": "trend_status"},
    indicators.youth_employment_share: {"employment_share": "youth_share", "youth_status": "youth_status"},
    indicators.tertiary_employment_share: {"employment_share": "tertiary_share", "education_status": "education_status"},
    indicators.age_balance_index: {"balance_index": "balance_index", "balance_status": "balance_status"},
    indicators.insurance_inflow_vitality: {"avg_new_ratio": "avg_new_ratio", "market_vitality": "market_vitality"},
    indicators.senior_employment_share: {"senior_share": "senior_share", "senior_status": "senior_status"},
}
#: Indicators of the whole country, stored as tables of their own.
NATIONAL_INSIGHTS = (indicators.industry_growth_contribution, indicators.industry_growth_rate,
                     indicators.seasonal_month_profile, indicators.education_growth_trend)


def run_all_insights(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One scorecard row per area from eleven indicators; the four national ones are stored below ``out_dir``.

    The star tables are built and stored once, so every feed is parsed once, and all
    fifteen indicators read the stored facts. An indicator that has no row for an area is NULL there.
    """
    out_dir = out_dir or shared_dir(spark, "insights")
    tables = as_tables(spark, base_dir)
    if not tables.star_dir:
        star_dir = fresh_dir(spark, "insight_star")
        write_tables(stage_tables(spark, star_tables(tables)), star_dir)
        tables = Tables(spark, tables.base_dir, star_dir=star_dir)
    write_tables({insight.__name__: insight(spark, tables) for insight in NATIONAL_INSIGHTS}, out_dir)
    areas = tables.stored("dim_area").select("area_id", "area_name", "province_name")
    columns = [insight(spark, tables).select("area_id", *[F.col(c).alias(name) for c, name in names.items()])
               for insight, names in AREA_INSIGHTS.items()]
    return reduce(lambda card, insight: card.join(insight, "area_id", "left"), columns, areas)


# Reference SQL (DuckDB): the indicators' own statements, joined by area.
RUN_ALL_INSIGHTS_SQL = (
    "SELECT a.area_id, a.area_name, a.province_name, "
    + ", ".join(f"i{k}.{c} AS {name}" for k, names in enumerate(AREA_INSIGHTS.values()) for c, name in names.items())
    + f" FROM ({AREA_DIMENSION_SQL}) a "
    + " ".join(f"LEFT JOIN ({getattr(indicators, insight.__name__.upper() + '_SQL')}) i{k} ON i{k}.area_id = a.area_id"
               for k, insight in enumerate(AREA_INSIGHTS)))
