"""CSV files held as texts in a table column, read by their own header and layout.

Deliveries arrive as rows of one file each. A file's header, quoting and line ends are
its own; months or areas head its value columns, in any order. Each file is taken apart
with built-in functions where it lies, so reading needs no shuffle and no wide schema.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthwise.functions.text import area_id_from_code, clean_label, parse_number, period_year_month

EXPORTS_SCHEMA = T.StructType([
    T.StructField("export_id", T.LongType()), T.StructField("file_name", T.StringType()),
    T.StructField("feed", T.StringType()), T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("content", T.StringType())])

# One field and the comma after it: in quotes, with doubled quotes inside, or plain.
_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*),'
_LINE_END = r"\r\n|\r|\n"


@dataclass(frozen=True)
class Layout:
    """How the files of one feed are laid out.

    ``titles`` head the columns that hold no values. ``label`` is the one of them that names
    the figure; without it, a second header line names each column. A month in the header
    counts for ``span`` columns. With ``Period`` among the titles, areas head the columns.
    """

    titles: tuple[str, ...]
    label: str | None = None
    span: int = 1


LAYOUTS = {
    "survey": Layout(("Period", "Item"), "Item"),
    "industry": Layout(("Area", "Industry", "Item", "Unit"), "Industry"),
    "population": Layout(("Area",)),
    "insurance": Layout(("Area",), span=3),
    "education": Layout(("Area", "Level"), "Level"),
    "age": Layout(("Area", "Age band"), "Age band"),
}


def csv_fields(line: Column) -> Column:
    """The fields of one CSV line, without their quotes and outer blanks."""
    def plain(field: Column) -> Column:
        quoted = (F.length(field) > 1) & field.startswith('"') & field.endswith('"')
        inner = F.replace(F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        return F.trim(F.when(quoted, inner).otherwise(field))

    return F.transform(F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD), F.lit(1)), plain)


def _layout_of(feed: Column) -> Column:
    """The layout as a struct (titles, label, span); null for an unknown feed."""
    known = None
    for name, layout in LAYOUTS.items():
        fields = F.struct(F.array(*map(F.lit, layout.titles)).alias("titles"), F.lit(layout.label).cast("string").alias("label"),
                          F.lit(layout.span).alias("span"))
        known = F.when(feed == name, fields) if known is None else known.when(feed == name, fields)
    return known


def _field(fields: str, title: Column | str) -> Column:
    """The field that stands below ``title``."""
    return F.get(fields, (F.array_position("header", F.lit(title) if isinstance(title, str) else title) - 1).cast("int"))


def export_cells(exports: DataFrame, item: str) -> DataFrame:
    """All cells of all files: export_id, feed, loaded_at, area_id, year_month, label, value.

    Only cells with a usable area code, month and label count, and of files with a column
    Item beside Area those about ``item``. A file without its feed's header gives no cells, nor
    do null contents and unknown feeds. Of several different header lines in a file the first
    in text order counts. Values that are no number are NULL, as are those a short line lacks.
    """
    by_area = F.array_contains("layout.titles", "Period")
    months = lambda fields: F.exists(fields, lambda f: period_year_month(f).isNotNull())
    files = exports.select(
        "export_id", "feed", "loaded_at", _layout_of(F.col("feed")).alias("layout"),
        F.transform(F.split(F.regexp_replace("content", r"^\x{FEFF}", ""), _LINE_END), csv_fields).alias("lines"))
    files = files.withColumn("titled", F.filter("lines", lambda fields: F.size(F.array_except("layout.titles", fields)) == 0))
    files = files.withColumn(
        "header", F.array_min(F.filter("titled", lambda fields: by_area | months(fields)))).withColumn(
        "names", F.array_min(F.filter("titled", lambda fields: F.col("layout.label").isNull() & ~months(fields))))

    def column(head: Column, i: Column) -> Column:
        before = [F.when(F.col("layout.span") > k, period_year_month(F.get("header", i - k))) for k in (1, 2)]
        own = ~F.array_contains("layout.titles", head)
        return F.struct(i.alias("at"), clean_label(F.get("names", i)).alias("label"),
                        F.when(own & by_area, area_id_from_code(head)).alias("area_id"),
                        F.when(own & ~by_area, F.coalesce(period_year_month(head), *before)).alias("year_month"))

    columns = F.filter(F.transform("header", column), lambda c: c["area_id"].isNotNull() | c["year_month"].isNotNull())
    # Outer explodes: the others test for rows before them, which would parse every file once more.
    lines = files.withColumn("columns", columns).select(
        "export_id", "feed", "loaded_at", "layout", "header", "columns", F.explode_outer("lines").alias("fields"))
    # What a line says about all its cells is worked out once, before the line is spread.
    lines = lines.select(
        "export_id", "feed", "loaded_at", "fields", "columns", area_id_from_code(_field("fields", "Area")).alias("area_id"),
        period_year_month(_field("fields", "Period")).alias("year_month"),
        clean_label(_field("fields", F.col("layout.label"))).alias("label"),
        (by_area | F.coalesce(_field("fields", "Item") == item, ~F.array_contains("layout.titles", "Item"))).alias("wanted"))
    cells = lines.withColumn("c", F.explode_outer("columns")).select(
        "export_id", "feed", "loaded_at", F.coalesce("c.area_id", "area_id").alias("area_id"),
        F.coalesce("c.year_month", "year_month").alias("year_month"), F.coalesce("label", "c.label").alias("label"),
        F.get("fields", "c.at").alias("text"), "wanted")
    return cells.where("wanted AND area_id IS NOT NULL AND year_month IS NOT NULL AND label IS NOT NULL").select(
        "export_id", "feed", "loaded_at", "area_id", "year_month", "label", parse_number("text").alias("value"))
