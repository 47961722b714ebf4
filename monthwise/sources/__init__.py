"""Table access and CSV readers."""

from monthwise.sources.tables import RAW_SCHEMAS, Tables, as_tables, optional_source

__all__ = ["RAW_SCHEMAS", "Tables", "as_tables", "optional_source"]
