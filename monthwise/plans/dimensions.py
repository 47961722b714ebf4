"""Dimensions: areas, industries, education levels and age bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions.text import clean_label, industry_code, industry_name
from monthwise.operators.store import store_table
from monthwise.plans.cells import INDUSTRY_ITEM, parsed
from monthwise.session import shared_dir
from monthwise.sources.tables import Tables, as_tables


def _stored(tables: Tables, name: str, rows: DataFrame, keys: list[str], out_dir: str | None) -> DataFrame:
    """Replace a dimension below ``out_dir`` once its keys are unique; one read from a stored star is only returned."""
    if tables.star_dir:
        return rows
    return store_table(tables.spark, name, rows, keys, out_dir or shared_dir(tables.spark, "star"))


def province_lookup(tables: Tables) -> DataFrame:
    """alias -> (province_id, official province_name). Both inputs are fixed-size
    reference tables (17 provinces), so joins against this are broadcast."""
    return (tables["province_alias"].join(F.broadcast(tables["province"]), "province_id")
            .select("alias", "province_id", "province_name"))


def area_dimension(tables: Tables) -> DataFrame:
    """Current name and province of every registered area.

    Newest ``updated_at`` wins; on a tie the smallest trimmed name. The province
    spelling (trimmed, white space collapsed) resolves through the alias list;
    an unknown spelling leaves the province NULL.
    """
    stored = tables.stored("dim_area")
    if stored is not None:
        return stored
    area = tables["area"].select(
        "area_id", "updated_at",
        F.trim("area_name").alias("area_name"),
        clean_label("province_name").alias("alias"))
    w = Window.partitionBy("area_id").orderBy(
        F.col("updated_at").desc(), F.col("area_name"), F.col("alias"))
    current = area.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")
    return (current.join(F.broadcast(province_lookup(tables)), "alias", "left")
            .select("area_id", "area_name", F.col("province_id").cast("int"), "province_name"))


def build_area_dimension(spark, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Area dimension: current name and province of every registered area; stored as dim_area."""
    tables = as_tables(spark, base_dir)
    return _stored(tables, "dim_area", area_dimension(tables), ["area_id"], out_dir)


def industry_dimension(tables: Tables) -> DataFrame:
    """Letter codes A-U with the name seen in most head-count rows (ties: smallest name)."""
    stored = tables.stored("dim_industry")
    if stored is not None:
        return stored
    raw = tables["industry_cells"].filter(F.trim("item_label") == INDUSTRY_ITEM)
    # the feed repeats few labels, so they are counted before they are read
    spellings = raw.groupBy("industry_label").agg(F.count(F.lit(1)).alias("_n"))
    label = clean_label("industry_label")
    named = parsed(spellings, ["_n"], industry_code=industry_code(label),
                   industry_name=industry_name(label)).filter(F.col("industry_code").isNotNull())
    counts = named.groupBy("industry_code", "industry_name").agg(F.sum("_n").alias("_n"))
    w = Window.partitionBy("industry_code").orderBy(F.col("_n").desc(), F.col("industry_name"))
    return (counts.withColumn("_r", F.row_number().over(w)).filter("_r = 1")
            .select("industry_code", "industry_name"))


def build_industry_dimension(spark, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Industry dimension of letter codes and names as delivered in the industry feed; stored as dim_industry."""
    tables = as_tables(spark, base_dir)
    return _stored(tables, "dim_industry", industry_dimension(tables), ["industry_code"], out_dir)


def code_dimensions(tables: Tables) -> DataFrame:
    """Education levels and age bands from the fixed code list; repeated rows count once."""
    return (tables["label_code"].filter(F.col("domain").isin("education", "age"))
            .select("domain", F.col("code").cast("int").alias("code"), F.col("label").alias("name")).distinct())


def build_code_dimensions(spark, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Education-level and age-band dimensions (domain, code, name); stored as dim_education and dim_age_group."""
    tables = as_tables(spark, base_dir)
    _stored(tables, "dim_education", education_dimension(tables), ["education_id"], out_dir)
    _stored(tables, "dim_age_group", age_dimension(tables), ["age_group_id"], out_dir)
    return code_dimensions(tables)


def education_dimension(tables: Tables) -> DataFrame:
    stored = tables.stored("dim_education")
    if stored is not None:
        return stored
    return (code_dimensions(tables).filter(F.col("domain") == "education")
            .select(F.col("code").alias("education_id"), F.col("name").alias("education_name")))


def age_dimension(tables: Tables) -> DataFrame:
    stored = tables.stored("dim_age_group")
    if stored is not None:
        return stored
    return (code_dimensions(tables).filter(F.col("domain") == "age")
            .select(F.col("code").alias("age_group_id"), F.col("name").alias("age_group_name")))


# Reference SQL (DuckDB): dimension rules stated with windows over raw tables.
DIMENSION_CTES_SQL = (
    r"area_ranked AS (SELECT area_id, trim(area_name) AS area_name, "
    r"trim(regexp_replace(province_name, '\s+', ' ', 'g')) AS alias, "
    r"row_number() OVER (PARTITION BY area_id ORDER BY updated_at DESC, trim(area_name), "
    r"trim(regexp_replace(province_name, '\s+', ' ', 'g'))) AS r FROM area),"
    "\n"
    r"dim_area AS (SELECT a.area_id, a.area_name, p.province_id, p.province_name FROM area_ranked a "
    r"LEFT JOIN province_alias pa ON pa.alias = a.alias LEFT JOIN province p ON p.province_id = pa.province_id "
    r"WHERE a.r = 1),"
    "\n"
    r"industry_named AS (SELECT regexp_extract(l, '^([A-U]) (.+)$', 1) AS industry_code, "
    r"regexp_extract(l, '^([A-U]) (.+)$', 2) AS industry_name FROM ("
    r"SELECT trim(regexp_replace(industry_label, '\s+', ' ', 'g')) AS l FROM industry_cells "
    r"WHERE trim(item_label) = 'Employed persons') WHERE regexp_matches(l, '^([A-U]) (.+)$')),"
    "\n"
    r"dim_industry AS (SELECT industry_code, industry_name FROM (SELECT industry_code, industry_name, "
    r"row_number() OVER (PARTITION BY industry_code ORDER BY count(*) DESC, industry_name) AS r "
    r"FROM industry_named GROUP BY industry_code, industry_name) WHERE r = 1),"
    "\n"
    r"dim_codes AS (SELECT DISTINCT domain, code, label AS name FROM label_code WHERE domain IN ('education', 'age'))"
)
AREA_DIMENSION_SQL = f"WITH {DIMENSION_CTES_SQL} SELECT * FROM dim_area"
INDUSTRY_DIMENSION_SQL = f"WITH {DIMENSION_CTES_SQL} SELECT * FROM dim_industry"
CODE_DIMENSIONS_SQL = f"WITH {DIMENSION_CTES_SQL} SELECT * FROM dim_codes"
