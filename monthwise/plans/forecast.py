"""Forecasts of every area's unemployment rate, with a backtest.

An area's rate is its level plus the season of the calendar month. Levels are medians, so
single wrong figures don't move them; seasons are the mean of what the areas show, as one area
has too few years to tell its own from chance. All areas are fitted at once by grouped aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.functions.text import month_of, year_of
from monthwise.operators.persist import materialize
from monthwise.plans.facts import survey_fact
from monthwise.session import shared_dir
from monthwise.sources.tables import as_tables

#: Months that a forecast covers, and over which seasons are told from the level.
YEAR = 12
#: Latest months that make the level.
LEVEL_MONTHS = 36
#: Months of figures that an area needs before the backtest.
LEAST_MONTHS = 24


def fit_rates(known: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Seasons (kind, phase, season) and levels (kind, area_id, level) from rows (kind, area_id, age, rate).

    ``age`` counts the months before the first forecast month, from 1. Months whose ages
    differ by whole years share a phase.
    """
    rows = known.withColumn("phase", F.col("age") % YEAR).withColumn("year", F.floor((F.col("age") - 1) / YEAR))
    usual = rows.groupBy("kind", "area_id", "year").agg(F.percentile("rate", 0.5).alias("usual"))
    own = (rows.join(usual, ["kind", "area_id", "year"]).groupBy("kind", "area_id", "phase")
           .agg(F.percentile(F.col("rate") - F.col("usual"), 0.5).alias("own")))
    # rounded, so that the order in which areas are added up doesn't show
    seasons = own.groupBy("kind", "phase").agg(F.round(F.avg("own"), 6).alias("season"))
    level = F.col("rate") - F.col("season")
    levels = rows.join(F.broadcast(seasons), ["kind", "phase"]).groupBy("kind", "area_id").agg(F.coalesce(
        F.percentile(F.when(F.col("age") <= LEVEL_MONTHS, level), 0.5), F.percentile(level, 0.5)).alias("level"))
    return seasons, levels


def forecast_area_rates(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Rates of the twelve months after the last known one, and of the last twelve as if they were unknown.

    Areas with fewer than 24 figures before the last twelve months are left out. The levels
    and seasons of both fits are saved below ``model_dir``.
    """
    model_dir = model_dir or shared_dir(spark, "rate_forecast_model")
    number = year_of("year_month") * 12 + month_of("year_month") - 1
    rates = materialize(spark, survey_fact(as_tables(spark, base_dir)).select(
        "area_id", number.alias("month"), F.col("unemployment_rate").alias("rate")), "known_rates")
    last = rates.agg(F.max("month")).first()[0]
    if last is None:
        return spark.createDataFrame([], "area_id long, year_month string, kind string, forecast double, actual double")
    starts = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.lit(start).alias("start"))
                                 for kind, start in (("backtest", last - YEAR + 1), ("forecast", last + 1))])).alias("_of")
    known = rates.select("*", starts).select("area_id", "rate", "_of.kind", (F.col("_of.start") - F.col("month")).alias("age")).where("age > 0")
    seasons, levels = fit_rates(known)
    seasons.write.mode("overwrite").parquet(f"{model_dir}/seasons")
    levels.write.mode("overwrite").parquet(f"{model_dir}/levels")
    seasons, levels = spark.read.parquet(f"{model_dir}/seasons"), spark.read.parquet(f"{model_dir}/levels")

    enough = rates.where(F.col("month") <= last - YEAR).groupBy("area_id").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_MONTHS)
    ahead = F.explode(F.sequence(F.lit(0), F.lit(YEAR - 1))).alias("ahead")
    coming = (levels.join(enough, "area_id", "left_semi").select("*", ahead)
              .withColumn("phase", (YEAR - F.col("ahead")) % YEAR)
              .join(F.broadcast(seasons), ["kind", "phase"], "left")
              .withColumn("month", F.when(F.col("kind") == "forecast", last + 1).otherwise(last - YEAR + 1) + F.col("ahead")))
    level = F.col("level") + F.coalesce("season", F.lit(0.0))
    name = F.format_string("%04d-%02d", F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"))
    return coming.join(rates, ["area_id", "month"], "left").select(
        "area_id", name.alias("year_month"), "kind", F.greatest(F.lit(0.0), F.least(F.lit(100.0), level)).alias("forecast"),
        F.col("rate").alias("actual"))
