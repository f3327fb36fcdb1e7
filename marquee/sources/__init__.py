"""Sources and sinks: declared schemas, Parquet and CSV readers and writers."""

from marquee.sources.schemas import CATALOG_SCHEMAS, SHOW_COLUMNS, SHOWS
from marquee.sources.tables import CatalogTables, load_catalog, parquet_scan, read_table, table_path

__all__ = [
    "CATALOG_SCHEMAS",
    "SHOW_COLUMNS",
    "SHOWS",
    "CatalogTables",
    "load_catalog",
    "parquet_scan",
    "read_table",
    "table_path",
]
