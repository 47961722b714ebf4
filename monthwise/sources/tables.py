"""Access to the raw feed tables and the fixed reference tables.

Every table is one Parquet dataset ``<base>/<name>.parquet``. A feed that is
absent yields an empty DataFrame with the declared columns, so downstream jobs
produce empty, typed facts instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from monthwise.sources.csv_texts import EXPORTS_SCHEMA

_FEED_COMMON = [
    T.StructField("file_name", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("region_label", T.StringType()),
    T.StructField("area_code", T.StringType()),
]


def _feed(*cols: str) -> T.StructType:
    return T.StructType(_FEED_COMMON + [T.StructField(c, T.StringType()) for c in cols])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "province": T.StructType([T.StructField("province_id", T.IntegerType()),
                              T.StructField("province_name", T.StringType())]),
    "province_alias": T.StructType([T.StructField("alias", T.StringType()),
                                    T.StructField("province_id", T.IntegerType())]),
    "label_code": T.StructType([T.StructField("domain", T.StringType()),
                                T.StructField("label", T.StringType()),
                                T.StructField("code", T.IntegerType())]),
    "area": T.StructType([T.StructField("area_id", T.LongType()),
                          T.StructField("area_name", T.StringType()),
                          T.StructField("province_name", T.StringType()),
                          T.StructField("updated_at", T.TimestampNTZType())]),
    "survey_cells": _feed("period_text", "metric_label", "value_text"),
    "industry_cells": _feed("industry_label", "item_label", "unit_label", "period_text", "value_text"),
    "population_cells": _feed("period_text", "metric_label", "value_text"),
    "insurance_cells": _feed("period_text", "insured_text", "new_text", "terminated_text"),
    "education_cells": _feed("class_label", "period_text", "value_text"),
    "age_cells": _feed("band_label", "period_text", "value_text"),
    "csv_exports": EXPORTS_SCHEMA,
}


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def optional_source(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet dataset, or an empty frame of ``schema`` when it is absent."""
    df = _read_or_none(spark, path)
    if df is None:
        return spark.createDataFrame([], schema)
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """Lazily loaded raw tables below one base folder.

    ``tables["survey_cells"]`` returns the DataFrame (cached per instance, so a
    job that uses a table twice plans one scan and Spark can reuse exchanges).
    """

    def __init__(self, spark: SparkSession, base_dir: str, paths: dict[str, str] | None = None,
                 filters: dict[str, Column] | None = None, frames: dict[str, DataFrame] | None = None,
                 star_dir: str | None = None, cells: DataFrame | None = None):
        """``paths`` relocates single tables; ``filters`` restricts a table's rows
        (e.g. to deliveries loaded before a cutoff); ``frames`` supplies tables
        as ready DataFrames; ``star_dir`` names a folder written by the load job,
        whose stored dimensions and facts are then read instead of rebuilt;
        ``cells`` supplies clean cells from elsewhere, which then take the place of
        those of the feed tables."""
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")
        self.star_dir = star_dir.rstrip("/") if star_dir else None
        self.cells = cells
        self.paths = dict(paths or {})
        self.filters = dict(filters or {})
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def path(self, name: str) -> str:
        return self.paths.get(name, f"{self.base_dir}/{name}.parquet")

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            schema = RAW_SCHEMAS.get(name)
            if schema is None:
                df = self.spark.read.parquet(self.path(name))
            else:
                df = optional_source(self.spark, self.path(name), schema)
            if name in self.filters:
                df = df.filter(self.filters[name])
            self._frames[name] = df
        return self._frames[name]

    def has(self, name: str) -> bool:
        return _read_or_none(self.spark, self.path(name)) is not None

    def stored(self, name: str) -> DataFrame | None:
        """A stored star table (facts keep their ``year`` partition column), or
        None when no star folder is set."""
        if not self.star_dir:
            return None
        key = f"star:{name}"
        if key not in self._frames:
            self._frames[key] = self.spark.read.parquet(f"{self.star_dir}/{name}")
        return self._frames[key]


def as_tables(spark: SparkSession, source: "str | Tables") -> Tables:
    """Jobs accept either a folder of raw tables or a prepared ``Tables``."""
    return source if isinstance(source, Tables) else Tables(spark, source)
