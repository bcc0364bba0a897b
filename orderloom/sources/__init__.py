"""Input table readers, and extract import and export for external systems."""

from orderloom.sources.readers import (
    Inputs,
    SchemaError,
    read_sources,
    read_table,
    read_tables,
)

__all__ = ["Inputs", "SchemaError", "read_sources", "read_table", "read_tables"]
