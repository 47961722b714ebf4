"""From delivered CSV files to clean cells and the six monthly facts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.operators.latest import latest_per_key
from monthwise.operators.persist import materialize
from monthwise.operators.store import LoadCheckError, key_problems, stage_tables, write_tables
from monthwise.plans.cells import CELL_CLUSTER, CELL_KEY, INDUSTRY_ITEM, area_ids
from monthwise.plans.facts import FACT_BUILDERS, FACT_COLUMNS, FACT_KEYS
from monthwise.session import shared_dir
from monthwise.sources.csv_texts import export_cells
from monthwise.sources.tables import Tables, as_tables


def known_export_cells(tables: Tables) -> DataFrame:
    """Cells of registered areas from all files, with the export_id of their file."""
    return export_cells(tables["csv_exports"], INDUSTRY_ITEM).join(area_ids(tables), "area_id", "left_semi")


def latest_export_cells(cells: DataFrame) -> DataFrame:
    """Of each cell the value delivered last, the largest on ties."""
    return latest_per_key(cells, CELL_KEY, cluster_by=CELL_CLUSTER).select(
        "feed", "area_id", "year_month", "label", "value", "loaded_at")


def parse_csv_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean cells of all delivered CSV files, each read by its own header and layout.

    The rules are those of the cells that come as rows: unknown areas and unusable months
    drop out, the newest delivery of a cell wins, and a value that is no number is NULL.
    """
    return latest_export_cells(known_export_cells(as_tables(spark, base_dir)))


def long_facts(facts: dict[str, DataFrame]) -> DataFrame:
    """All facts in one table: fact, area_id, year_month, code, measure, value; null measures are left out."""
    def long(name: str, df: DataFrame) -> DataFrame:
        code = [c for c in FACT_KEYS[name] if c not in ("area_id", "year_month")]
        measures = [c for c in FACT_COLUMNS[name] if c not in FACT_KEYS[name]]
        cells = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]))
        return df.select(F.lit(name).alias("fact"), "area_id", "year_month",
                         (F.col(code[0]).cast("string") if code else F.lit("")).alias("code"), cells.alias("_cell")).select(
            "fact", "area_id", "year_month", "code", "_cell.measure", "_cell.value").where("value IS NOT NULL")

    return reduce(DataFrame.unionByName, [long(name, df) for name, df in facts.items()])


def load_csv_exports(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the six facts from delivered CSV files, replacing earlier contents; returns them in long form.

    All files are parsed once. The facts are staged, their keys checked, and only then are
    the tables below ``out_dir`` replaced; a feed without files gives an empty table with
    its columns. ``files_without_cells`` lists the files that gave nothing, such as failed downloads.
    """
    out_dir = out_dir or shared_dir(spark, "export_star")
    tables = as_tables(spark, base_dir)
    parsed = materialize(spark, known_export_cells(tables), "export_cells")
    cells = materialize(spark, latest_export_cells(parsed), "latest_export_cells")
    ready = Tables(spark, tables.base_dir, frames={n: tables[n] for n in ("area", "label_code")}, cells=cells)
    staged = stage_tables(spark, {name: build(ready).select(*FACT_COLUMNS[name]) for name, build in FACT_BUILDERS.items()})
    problems = key_problems(staged, FACT_KEYS)
    if problems:
        raise LoadCheckError("; ".join(problems))
    silent = tables["csv_exports"].select("export_id", "feed", "file_name", "loaded_at").join(
        parsed.select("export_id").distinct(), "export_id", "left_anti")
    write_tables({**staged, "files_without_cells": silent}, out_dir)
    return long_facts(staged)
