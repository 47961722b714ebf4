"""Feed cells: parse the raw text rows, route rejects, keep the latest delivery.

Every single-value feed (survey, industry, population, education, age) becomes
rows of (feed, area_id, year_month, label, value, loaded_at). The insurance feed
carries three numbers per row and is staged separately.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.functions.text import (
    area_id_from_code,
    clean_label,
    parse_integer,
    parse_number,
    period_year_month,
)
from monthwise.operators.latest import latest_per_key
from monthwise.operators.persist import unsorted_partitions
from monthwise.session import shared_dir
from monthwise.sources.tables import Tables, as_tables

# Label column of each single-value feed; the feed name is the table name without "_cells".
LABEL_COLUMNS = {
    "survey": "metric_label",
    "industry": "industry_label",
    "population": "metric_label",
    "education": "class_label",
    "age": "band_label",
}
VALUE_FEEDS = tuple(LABEL_COLUMNS)
ALL_FEEDS = VALUE_FEEDS[:3] + ("insurance",) + VALUE_FEEDS[3:]
# Industry rows carry two items; only head-counts are cells of the fact.
INDUSTRY_ITEM = "Employed persons"
CELL_KEY = ("feed", "area_id", "year_month", "label")
# Cells are clustered by area and month: the latest-wins aggregates, the
# per-area-month pivots and the joins between facts all reuse this partitioning.
CELL_CLUSTER = ("area_id", "year_month")


def area_ids(tables: Tables) -> DataFrame:
    """Distinct registered area ids."""
    return tables["area"].select("area_id").distinct()


def parsed(rows: DataFrame, keep: list, **columns: F.Column) -> DataFrame:
    """The columns ``keep`` and the given ones, which are computed once for each row.

    In place of a plain column's name Spark puts its expression, so each filter and join
    on it would parse the text again. It doesn't do so with a generated row.
    """
    return rows.select(*keep, F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def staged_feed(tables: Tables, feed: str, cells_only: bool = False) -> DataFrame:
    """All rows of one single-value feed with parsed columns next to the raw ones.

    Columns: feed, file_name, loaded_at, region_label, area_code, period_text,
    value_text, item_ok, area_id, year_month, label, value. With ``cells_only``
    rows of other items are left out before their texts are parsed.
    """
    raw = tables[f"{feed}_cells"]
    item_ok = (F.trim(raw["item_label"]) == INDUSTRY_ITEM) if feed == "industry" else F.lit(True)
    if cells_only:
        raw = raw.filter(item_ok)
    return parsed(
        raw, [F.lit(feed).alias("feed"), "file_name", "loaded_at", "region_label", "area_code", "period_text", "value_text"],
        item_ok=item_ok,
        area_id=area_id_from_code("area_code"),
        year_month=period_year_month("period_text"),
        label=clean_label(raw[LABEL_COLUMNS[feed]]),
        value=parse_number("value_text"),
    )


def staged_feeds(tables: Tables, feeds: Iterable[str] = VALUE_FEEDS, cells_only: bool = False) -> DataFrame:
    return reduce(DataFrame.unionByName, [staged_feed(tables, f, cells_only) for f in feeds])


def valid_cell_rows(tables: Tables, feeds: Iterable[str] = VALUE_FEEDS) -> DataFrame:
    """Rows that pass the area, period and item rules (before latest wins)."""
    staged = staged_feeds(tables, feeds, cells_only=True)
    ok = staged.filter(F.col("area_id").isNotNull() & F.col("year_month").isNotNull())
    return ok.join(area_ids(tables), "area_id", "left_semi")


def clean_feed_cells(tables: Tables, feeds: Iterable[str] = VALUE_FEEDS) -> DataFrame:
    """Latest delivery of every (feed, area_id, year_month, label) cell."""
    if tables.cells is not None:
        return tables.cells.where(F.col("feed").isin(*feeds))
    rows = valid_cell_rows(tables, feeds)
    latest = latest_per_key(rows, CELL_KEY, cluster_by=CELL_CLUSTER)
    return latest.select("feed", "area_id", "year_month", "label", "value", "loaded_at")


def clean_cells(spark, base_dir: str) -> DataFrame:
    """Parse every single-value feed cell into area, month, label and number,
    keeping the latest delivery of each cell. Total, sub-header and unknown-area
    rows drop out because their area code matches no registered area."""
    return clean_feed_cells(as_tables(spark, base_dir))


def staged_insurance(tables: Tables) -> DataFrame:
    """Insurance rows with parsed area, period and the three integer counts."""
    raw = tables["insurance_cells"]
    return parsed(
        raw, [F.lit("insurance").alias("feed"), "file_name", "loaded_at", "region_label", "area_code", "period_text"],
        area_id=area_id_from_code("area_code"),
        year_month=period_year_month("period_text"),
        insured_count=parse_integer("insured_text"),
        new_insured=parse_integer("new_text"),
        terminated_insured=parse_integer("terminated_text"),
    )


def _reason(known: str) -> F.Column:
    return (F.when(F.col("area_code").isNull(), "total_row")
            .when(F.col("area_id").isNull() | F.col(known).isNull(), "unknown_area")
            .when(F.col("year_month").isNull(), "bad_period")
            .when(F.col("value").isNull(), "bad_value")
            .otherwise("ok"))


def routed_rows(tables: Tables, feeds: Iterable[str] = VALUE_FEEDS) -> DataFrame:
    """Every input row with its routing reason: 'total_row', 'unknown_area',
    'bad_period', 'bad_value' or 'ok' (first that applies).

    The area register is joined with a marker column (left join on distinct
    ids), so the reason depends on the row and the register alone.
    """
    staged = staged_feeds(tables, feeds)
    known = area_ids(tables).withColumn("_known", F.lit(True))
    return staged.join(known, "area_id", "left").withColumn("reason", _reason("_known")).drop("_known")


def quarantine_counts(routed: DataFrame) -> DataFrame:
    return routed.groupBy("feed", "reason").agg(F.count(F.lit(1)).alias("rows"))


def write_quarantine(routed: DataFrame, path: str) -> DataFrame:
    """Store rejected rows with their reason (partitioned by feed and reason) and read them back."""
    rejected = routed.filter(F.col("reason") != "ok")
    with unsorted_partitions(routed.sparkSession):
        (rejected.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("feed", "reason").parquet(path))
    return routed.sparkSession.read.schema(rejected.schema).parquet(path)


def quarantine_rejected_cells(spark, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write feed rows that do not reach clean cells to a quarantine table, with their reason;
    returns the number of rows by feed and reason.

    Usable rows aren't written: their number is that of all rows less the rejected ones.
    """
    tables = as_tables(spark, base_dir)
    rejected = quarantine_counts(write_quarantine(routed_rows(tables), out_dir or shared_dir(spark, "quarantine")))
    total = reduce(DataFrame.unionByName, [
        tables[f"{feed}_cells"].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(feed).alias("feed"), F.lit("ok").alias("reason"), "rows")
        for feed in VALUE_FEEDS])
    less = rejected.select("feed", F.lit("ok").alias("reason"), (-F.col("rows")).alias("rows"))
    counts = rejected.unionByName(total).unionByName(less).groupBy("feed", "reason").agg(F.sum("rows").alias("rows"))
    return spark.createDataFrame(counts.where("rows > 0").collect(), counts.schema)  # at most five reasons a feed


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, raw tables registered under their names).
# It states the cell rules independently of the Spark plan above and is used
# by the tests to check it: latest delivery by a window, not by aggregates.

AREA_ID_SQL = r"CASE WHEN regexp_matches(trim({c}), '^[0-9]+$') THEN TRY_CAST(trim({c}) AS BIGINT) END"
_PERIOD_RE = r"'^([0-9]{4})[.년]([0-9]{1,2})'"
YEAR_MONTH_SQL = (
    r"CASE WHEN regexp_extract(trim({c}), " + _PERIOD_RE + r", 1) <> '' "
    r"AND TRY_CAST(regexp_extract(trim({c}), " + _PERIOD_RE + r", 2) AS INTEGER) BETWEEN 1 AND 12 "
    r"THEN regexp_extract(trim({c}), " + _PERIOD_RE + r", 1) || '-' || "
    r"lpad(CAST(TRY_CAST(regexp_extract(trim({c}), " + _PERIOD_RE + r", 2) AS INTEGER) AS VARCHAR), 2, '0') END"
)
NUMBER_SQL = (r"CASE WHEN regexp_matches(replace(trim({c}), ',', ''), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') "
              r"THEN TRY_CAST(replace(trim({c}), ',', '') AS DOUBLE) END")
INTEGER_SQL = (r"CASE WHEN regexp_matches(replace(trim({c}), ',', ''), '^[+-]?[0-9]+$') "
               r"THEN TRY_CAST(replace(trim({c}), ',', '') AS BIGINT) END")
LABEL_SQL = r"trim(regexp_replace({c}, '\s+', ' ', 'g'))"


def _staged_branch(feed: str, label: str, item_ok: str = "TRUE") -> str:
    return (f"SELECT '{feed}' AS feed, file_name, loaded_at, region_label, area_code, period_text, "
            f"{label} AS label_text, value_text, {item_ok} AS item_ok FROM {feed}_cells")


CELL_CTES_SQL = (
    "staged AS ("
    + " UNION ALL ".join([
        _staged_branch("survey", "metric_label"),
        _staged_branch("industry", "industry_label", "trim(item_label) = 'Employed persons'"),
        _staged_branch("population", "metric_label"),
        _staged_branch("education", "class_label"),
        _staged_branch("age", "band_label"),
    ])
    + "),\n"
    "parsed AS (SELECT feed, file_name, loaded_at, region_label, area_code, period_text, value_text, item_ok, "
    + AREA_ID_SQL.replace("{c}", "area_code") + " AS area_id, "
    + YEAR_MONTH_SQL.replace("{c}", "period_text") + " AS year_month, "
    + LABEL_SQL.replace("{c}", "label_text") + " AS label, "
    + NUMBER_SQL.replace("{c}", "value_text") + " AS value FROM staged),\n"
    "known_area AS (SELECT DISTINCT area_id FROM area),\n"
    "valid AS (SELECT * FROM parsed WHERE item_ok AND area_id IS NOT NULL AND year_month IS NOT NULL "
    "AND area_id IN (SELECT area_id FROM known_area)),\n"
    "clean AS (SELECT feed, area_id, year_month, label, max(value) AS value, loaded_at FROM ("
    "SELECT *, max(loaded_at) OVER (PARTITION BY feed, area_id, year_month, label) AS last_load FROM valid) "
    "WHERE loaded_at = last_load GROUP BY feed, area_id, year_month, label, loaded_at),\n"
    "routed AS (SELECT p.*, CASE WHEN p.area_code IS NULL THEN 'total_row' "
    "WHEN p.area_id IS NULL OR k.area_id IS NULL THEN 'unknown_area' "
    "WHEN p.year_month IS NULL THEN 'bad_period' WHEN p.value IS NULL THEN 'bad_value' ELSE 'ok' END AS reason "
    "FROM parsed p LEFT JOIN known_area k ON k.area_id = p.area_id)"
)

CLEAN_CELLS_SQL = f"WITH {CELL_CTES_SQL} SELECT feed, area_id, year_month, label, value, loaded_at FROM clean"
QUARANTINE_COUNTS_SQL = f"WITH {CELL_CTES_SQL} SELECT feed, reason, count(*) AS rows FROM routed GROUP BY feed, reason"
