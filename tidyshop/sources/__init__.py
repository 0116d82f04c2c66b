"""Reading raw tables and writing prepared data sets."""

from tidyshop.sources.load import (
    NULL_TOKENS,
    LoadOutcome,
    load_report,
    load_tables,
    read_csv_table,
    read_parquet_table,
)
from tidyshop.sources.schemas import DATE_COLUMNS, RAW_SCHEMAS, TABLE_NAMES

__all__ = [
    "DATE_COLUMNS",
    "NULL_TOKENS",
    "RAW_SCHEMAS",
    "TABLE_NAMES",
    "LoadOutcome",
    "load_report",
    "load_tables",
    "read_csv_table",
    "read_parquet_table",
]
