"""Column expressions shared by the jobs (all JVM-side built-ins)."""
from monthwise.functions.text import (
    area_id_from_code,
    clean_label,
    industry_code,
    industry_name,
    parse_integer,
    parse_number,
    period_month,
    period_year,
    period_year_month,
    thousands_exact,
    year_of,
    month_of,
)

__all__ = [
    "area_id_from_code", "clean_label", "industry_code", "industry_name",
    "month_of", "parse_integer", "parse_number", "period_month", "period_year",
    "period_year_month", "thousands_exact", "year_of",
]
