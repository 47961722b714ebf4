"""How things were known or named at an earlier time: areas with their history, facts under
the names of their month, and every past state of the national unemployment rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthwise.functions.text import clean_label, month_of, year_of
from monthwise.operators.latest import latest_per_key
from monthwise.operators.persist import materialize
from monthwise.operators.store import store_table
from monthwise.plans.cells import CELL_CTES_SQL, valid_cell_rows
from monthwise.plans.dimensions import province_lookup
from monthwise.plans.facts import FACT_CTES_SQL, RATE_LABEL, survey_fact
from monthwise.session import shared_dir
from monthwise.sources.tables import Tables, as_tables


def area_versions(tables: Tables) -> DataFrame:
    """Every name and province an area has had, with the time from which and up to which it held.

    Of rows with one ``updated_at``, the one that the current dimension would take counts.
    Rows that change nothing belong to the version before them. Re-sent rows are combined
    before the shuffle, so a task sees only the different versions of an area.
    """
    row = F.struct(F.trim("area_name").alias("area_name"), clean_label("province_name").alias("alias"))
    dated = tables["area"].groupBy("area_id", F.col("updated_at").alias("valid_from")).agg(F.min(row).alias("_row"))
    named = (dated.select("area_id", "valid_from", "_row.*")
             .join(F.broadcast(province_lookup(tables)), "alias", "left")
             .select("area_id", "valid_from", "area_name", F.col("province_id").cast("int").alias("province_id"), "province_name"))
    in_time = Window.partitionBy("area_id").orderBy("valid_from")
    same = F.lag("area_name").over(in_time).eqNullSafe(F.col("area_name")) & F.lag("province_id").over(in_time).eqNullSafe(F.col("province_id"))
    first = F.row_number().over(in_time) == 1
    changed = named.withColumn("_new", first | ~same).where("_new")
    following = F.lead("valid_from").over(in_time)
    return changed.select("area_id", "area_name", "province_id", "province_name", "valid_from",
                          following.alias("valid_to"), following.isNull().alias("is_current"))


def area_history_dimension(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Area dimension with history, stored as dim_area_history once its keys are unique."""
    return store_table(spark, "dim_area_history", area_versions(as_tables(spark, base_dir)), ["area_id", "valid_from"],
                       out_dir or shared_dir(spark, "star"))


def unemployment_as_named(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unemployment facts under the name and province that each area had on the first of the month.

    Facts and versions of an area are put in order of time, and each fact takes the last
    version before it; the first version also counts for earlier months. So each fact gives
    one row, however many versions there are, and no pairs are formed.
    """
    tables = as_tables(spark, base_dir)
    by_area = Window.partitionBy("area_id")
    version = F.struct("area_name", "province_name")
    earliest = F.col("valid_from") == F.min("valid_from").over(by_area)
    versions = area_versions(tables).select(
        "area_id", F.when(~earliest, F.col("valid_from")).alias("at"), version.alias("version"),
        F.when(F.col("is_current"), F.col("area_name")).alias("now"))
    facts = survey_fact(tables).select(
        "area_id", F.to_timestamp_ntz(F.concat("year_month", F.lit("-01 00:00:00"))).alias("at"),
        F.struct("year_month", "unemployment_rate", "employed_persons").alias("fact"))
    rows = versions.unionByName(facts, allowMissingColumns=True)
    # a version that starts at the very time of a fact already counts for it
    until = by_area.orderBy(F.asc_nulls_first("at"), F.col("fact").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    named = (rows.withColumn("version", F.last("version", ignorenulls=True).over(until))
             .withColumn("current_name", F.max("now").over(by_area)).where("fact IS NOT NULL"))
    return named.select("area_id", "fact.year_month", "version.area_name", "version.province_name", "current_name",
                        (~F.col("version.area_name").eqNullSafe(F.col("current_name"))).alias("renamed"),
                        "fact.unemployment_rate", "fact.employed_persons")


def _month_number(year_month: str) -> F.Column:
    return year_of(year_month) * 12 + month_of(year_month) - 1


def _month_name(number: str) -> F.Column:
    return F.format_string("%04d-%02d", F.floor(F.col(number) / 12).cast("int"), (F.col(number) % 12 + 1).cast("int"))


def rate_changes(tables: Tables) -> DataFrame:
    """Per area, month and month of delivery: the rate known at its end and the one known before."""
    loaded = F.year("loaded_at") * 12 + F.month("loaded_at") - 1
    rates = valid_cell_rows(tables, ["survey"]).where(F.col("label") == RATE_LABEL).withColumn("vintage", loaded)
    known = latest_per_key(rates, ["area_id", "year_month", "vintage"], cluster_by=["area_id", "year_month"])
    before = F.lag("value").over(Window.partitionBy("area_id", "year_month").orderBy("vintage"))
    return known.select("area_id", "year_month", "vintage", "value", before.alias("before"))


def national_rate_vintages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month's mean unemployment rate over areas, as it stood at the end of every later month.

    One pass over the deliveries gives what each changed: areas gained or lost, and the
    difference of the sum of rates. Running sums of these give all states; they are as long
    as there are pairs of months. Rates are summed as decimals, so nothing is lost on the way.
    """
    tables = as_tables(spark, base_dir)
    number = lambda c: F.coalesce(F.col(c).try_cast("decimal(28,10)"), F.lit(0))
    changed = materialize(spark, rate_changes(tables).groupBy("year_month", "vintage").agg(
        F.sum(F.col("value").isNotNull().cast("int") - F.col("before").isNotNull().cast("int")).alias("gained"),
        F.sum(number("value") - number("before")).alias("added"),
        F.count_if(~F.col("value").eqNullSafe(F.col("before"))).alias("changed_areas")), "rate_changes")
    last = tables["survey_cells"].agg(F.max(F.year("loaded_at") * 12 + F.month("loaded_at") - 1).alias("last"))
    months = (changed.groupBy("year_month").agg(F.min("vintage").alias("first")).join(F.broadcast(last))
              .select("year_month", F.explode(F.sequence("first", "last")).alias("vintage")))
    so_far = Window.partitionBy("year_month").orderBy("vintage").rowsBetween(Window.unboundedPreceding, 0)
    states = months.join(changed, ["year_month", "vintage"], "left").select(
        "year_month", "vintage", F.sum("gained").over(so_far).alias("areas"), F.sum("added").over(so_far).alias("total"),
        F.coalesce("changed_areas", F.lit(0)).alias("changed_areas"))
    return states.where("areas > 0").select(
        _month_name("vintage").alias("vintage"), "year_month", "areas",
        (F.col("total").cast("double") / F.col("areas")).alias("mean_rate"), "changed_areas")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables: versions by windows, facts by an interval
# join, and each vintage built anew from the rows delivered until then.
_HISTORY_CTES_SQL = r"""
dated AS (
  SELECT area_id, updated_at, trim(area_name) AS area_name, trim(regexp_replace(a.province_name, '\s+', ' ', 'g')) AS alias
  FROM area a QUALIFY row_number() OVER (PARTITION BY area_id, updated_at ORDER BY trim(area_name), alias) = 1),
provinced AS (
  SELECT area_id, updated_at, area_name, p.province_id, p.province_name,
    row_number() OVER w AS r, lag(area_name) OVER w AS old_name, lag(p.province_id) OVER w AS old_province
  FROM dated LEFT JOIN province_alias USING (alias) LEFT JOIN province p USING (province_id)
  WINDOW w AS (PARTITION BY area_id ORDER BY updated_at)),
history AS (
  SELECT area_id, area_name, province_id, province_name, updated_at AS valid_from,
    lead(updated_at) OVER (PARTITION BY area_id ORDER BY updated_at) AS valid_to, valid_to IS NULL AS is_current
  FROM provinced WHERE r = 1 OR area_name IS DISTINCT FROM old_name OR province_id IS DISTINCT FROM old_province)"""

AREA_HISTORY_DIMENSION_SQL = f"WITH {_HISTORY_CTES_SQL} SELECT * FROM history"

UNEMPLOYMENT_AS_NAMED_SQL = f"WITH {FACT_CTES_SQL}, {_HISTORY_CTES_SQL}" + """,
ranged AS (SELECT *, CASE WHEN row_number() OVER (PARTITION BY area_id ORDER BY valid_from) = 1
    THEN TIMESTAMP '0001-01-01' ELSE valid_from END AS since FROM history)
SELECT f.area_id, year_month, h.area_name, h.province_name, c.area_name AS current_name,
  h.area_name <> c.area_name AS renamed, unemployment_rate, employed_persons
FROM survey_fact f
JOIN ranged h ON h.area_id = f.area_id AND h.since <= CAST(year_month || '-01' AS TIMESTAMP)
  AND (h.valid_to IS NULL OR CAST(year_month || '-01' AS TIMESTAMP) < h.valid_to)
JOIN history c ON c.area_id = f.area_id AND c.is_current"""

NATIONAL_RATE_VINTAGES_SQL = f"WITH {CELL_CTES_SQL}" + f""",
ends AS (SELECT unnest(generate_series(date_trunc('month', min(loaded_at)), date_trunc('month', max(loaded_at)),
    INTERVAL 1 MONTH)) AS m FROM survey_cells),
states AS (
  SELECT m, area_id, year_month, max(value) AS rate
  FROM (SELECT m, v.*, max(loaded_at) OVER (PARTITION BY m, area_id, year_month) AS newest
    FROM ends, valid v WHERE feed = 'survey' AND label = '{RATE_LABEL}' AND loaded_at < m + INTERVAL 1 MONTH)
  WHERE loaded_at = newest GROUP BY ALL),
compared AS (
  SELECT coalesce(n.m, o.m + INTERVAL 1 MONTH) AS m, coalesce(n.year_month, o.year_month) AS year_month,
    n.rate, n.rate IS DISTINCT FROM o.rate AS changed
  FROM states n FULL JOIN (SELECT * FROM states WHERE m < (SELECT max(m) FROM ends)) o
    ON o.m + INTERVAL 1 MONTH = n.m AND o.area_id = n.area_id AND o.year_month = n.year_month)
SELECT strftime(m, '%Y-%m') AS vintage, year_month, count(rate) AS areas, avg(rate) AS mean_rate,
  count(*) FILTER (changed) AS changed_areas
FROM compared GROUP BY ALL HAVING count(rate) > 0"""
