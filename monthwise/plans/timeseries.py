"""National rate series and its additive seasonal decomposition.

The series has one row per month: its length is the covered period span (105
months), which never grows with the number of areas, so the ordered windows
below run over a small, bounded input. The per-month mean itself is a
distributed aggregate over all area-month rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthwise.plans.ml import MART_SQL_HEAD, feature_mart
from monthwise.plans.regional import PROVINCE_MONTHLY_ROLLUP_SQL, province_monthly_rollup


def rate_series(mart: DataFrame) -> DataFrame:
    """Unweighted mean unemployment rate over the areas present each month."""
    return (mart.groupBy("year_month").agg(F.avg("unemployment_rate").alias("mean_rate"))
            .select("year_month", F.to_date(F.concat("year_month", F.lit("-01"))).alias("period_date"),
                    "mean_rate"))


def national_rate_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean unemployment rate over areas per month, as a dated series."""
    return rate_series(feature_mart(spark, base_dir))


def additive_decomposition(series: DataFrame, order: str, value: str, period: int = 12) -> DataFrame:
    """Trend (centred 2 x period moving average), seasonal (phase means of the
    detrended series, centred to mean 0) and residual; phase is the row position
    modulo ``period``. Raises when fewer than two full periods are present.
    """
    if period % 2:
        raise ValueError("period must be even")
    n = series.count()
    if n < 2 * period:
        raise ValueError(f"seasonal decomposition needs at least {2 * period} observations, got {n}")
    h = period // 2
    by_order = Window.orderBy(order)
    x = F.col(value)
    pos = series.withColumn("_t", F.row_number().over(by_order) - 1)
    around = by_order.rowsBetween(-h, h)
    inner = by_order.rowsBetween(-(h - 1), h - 1)
    full = F.count(x).over(around) == 2 * h + 1
    trend = (F.sum(x).over(inner) + 0.5 * (F.lag(x, h).over(by_order) + F.lead(x, h).over(by_order))) / period
    pos = pos.withColumn("trend", F.when(full, trend)).withColumn("_phase", F.col("_t") % period)
    phase_mean = F.avg(x - F.col("trend")).over(Window.partitionBy("_phase"))
    pos = pos.withColumn("_pm", phase_mean)
    # the centring offset is the mean of the (at most ``period``) phase means: one scalar
    offset = pos.select("_phase", "_pm").distinct().agg(F.avg("_pm")).first()[0]
    pos = pos.withColumn("seasonal", F.col("_pm") - F.lit(offset))
    return pos.select(order, x.alias("observed"), "trend", "seasonal",
                      (x - F.col("trend") - F.col("seasonal")).alias("resid"))


def seasonal_decompose(spark: SparkSession, base_dir: str) -> DataFrame:
    """Additive decomposition of the national rate series, period 12."""
    series = national_rate_series(spark, base_dir)
    return additive_decomposition(series, "year_month", "mean_rate", 12)


def province_seasonally_adjusted_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per province and month the mean area unemployment rate with the national
    seasonal component of that month taken out.

    The seasonal component comes from the additive decomposition of the
    national rate series (one value per month of the covered span, at most 12
    per calendar year), so it is broadcast to the province rollup. Months
    outside the national series keep their rate but get no adjusted value.
    """
    seasonal = seasonal_decompose(spark, base_dir).select("year_month", "seasonal")
    rollup = province_monthly_rollup(spark, base_dir)
    return (rollup.join(F.broadcast(seasonal), "year_month", "left")
            .select("province_id", "province_name", "year_month", "mean_area_rate", "seasonal",
                    (F.col("mean_area_rate") - F.col("seasonal")).alias("adjusted_rate")))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables.
_SERIES_CTE = (MART_SQL_HEAD + ",\nseries AS (SELECT year_month, CAST(year_month || '-01' AS DATE) AS period_date, "
               "avg(unemployment_rate) AS mean_rate FROM mart GROUP BY year_month)")
NATIONAL_RATE_SERIES_SQL = _SERIES_CTE + "\nSELECT * FROM series"
SEASONAL_DECOMPOSE_SQL = _SERIES_CTE + (
    ",\npos AS (SELECT year_month, mean_rate AS x, row_number() OVER (ORDER BY year_month) - 1 AS t FROM series),\n"
    "tr AS (SELECT *, CASE WHEN count(x) OVER (ORDER BY t ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING) = 13 "
    "THEN (sum(x) OVER (ORDER BY t ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) "
    "+ 0.5 * (lag(x, 6) OVER (ORDER BY t) + lead(x, 6) OVER (ORDER BY t))) / 12 END AS trend FROM pos),\n"
    "ph AS (SELECT t % 12 AS phase, avg(x - trend) AS pm FROM tr GROUP BY 1)\n"
    "SELECT tr.year_month, tr.x AS observed, tr.trend, ph.pm - (SELECT avg(pm) FROM ph) AS seasonal, "
    "tr.x - tr.trend - (ph.pm - (SELECT avg(pm) FROM ph)) AS resid FROM tr JOIN ph ON ph.phase = tr.t % 12")
PROVINCE_SEASONALLY_ADJUSTED_RATE_SQL = (
    "SELECT p.province_id, p.province_name, p.year_month, p.mean_area_rate, d.seasonal, "
    "p.mean_area_rate - d.seasonal AS adjusted_rate\nFROM (" + PROVINCE_MONTHLY_ROLLUP_SQL + ") p\n"
    "LEFT JOIN (" + SEASONAL_DECOMPOSE_SQL + ") d USING (year_month)")
