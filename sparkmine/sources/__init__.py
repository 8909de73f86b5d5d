"""Readers for the raw exports and sinks for results."""
from sparkmine.sources.tables import INPUT_TABLES, SCHEMAS, read_table, table_path
from sparkmine.sources.text import scan_csv_inferred, scan_csv_positional, scan_csv_strings, scan_json

__all__ = [
    "INPUT_TABLES",
    "SCHEMAS",
    "read_table",
    "table_path",
    "scan_csv_inferred",
    "scan_csv_positional",
    "scan_csv_strings",
    "scan_json",
]
