"""Raw table readers, table and file sinks, and model storage."""

from wardline.sources.raw import RAW_SCHEMAS, RAW_TABLES, read_csv, read_raw
from wardline.sources.sinks import read_table, write_csv, write_table

__all__ = ["RAW_SCHEMAS", "RAW_TABLES", "read_csv", "read_raw", "read_table", "write_csv", "write_table"]
