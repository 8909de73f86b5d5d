"""Column expressions shared by the jobs. All of them are built-in Spark expressions, so they stay
inside whole-stage code generation and never leave the JVM."""

from sparkmine.functions.columns import (
    csv_field,
    csv_line,
    decode_json_string,
    encode_json_string,
    format_items,
    hash_percent,
    lenient_int,
    parse_mdy_date,
)

__all__ = [
    "csv_field",
    "csv_line",
    "decode_json_string",
    "encode_json_string",
    "format_items",
    "hash_percent",
    "lenient_int",
    "parse_mdy_date",
]
