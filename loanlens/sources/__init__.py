"""Declared schemas and readers for the raw banking tables."""

from loanlens.sources.catalog import CATALOG_TABLES, scan_catalog
from loanlens.sources.schemas import RAW_SCHEMAS, RAW_TABLES
from loanlens.sources.tables import read_table, read_tables
from loanlens.sources.text import scan_csv, write_csv

__all__ = [
    "CATALOG_TABLES",
    "RAW_SCHEMAS",
    "RAW_TABLES",
    "read_table",
    "read_tables",
    "scan_catalog",
    "scan_csv",
    "write_csv",
]
