"""Readers of the raw marketplace exports and writers of warehouse tables."""

from tillwise.sources.raw import (
    RAW_TABLES,
    MissingColumnError,
    normalize_columns,
    read_csv_table,
    read_csv_tables,
    read_raw_table,
    read_raw_tables,
    require_columns,
    with_source_position,
)

__all__ = [
    "RAW_TABLES",
    "MissingColumnError",
    "normalize_columns",
    "read_csv_table",
    "read_csv_tables",
    "read_raw_table",
    "read_raw_tables",
    "require_columns",
    "with_source_position",
]
