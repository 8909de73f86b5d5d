"""Compare a Spark result with a DuckDB statement over the same Parquet tables, ignoring row order."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb


def duck(root: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB with every table of ``root`` registered as a view under its name."""
    con = duckdb.connect()
    for path in sorted(Path(root).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, decimal.Decimal):
        return round(float(value), digits)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "asDict"):
        return tuple(_norm(v, digits) for v in value)
    return value


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def same_rows(spark_rows, duck_rows, digits: int = 9) -> tuple[bool, str]:
    """Multiset equality after normalising floats to ``digits`` places and arrays to tuples."""
    left = Counter(tuple(_norm(v, digits) for v in r) for r in spark_rows)
    right = Counter(tuple(_norm(v, digits) for v in r) for r in duck_rows)
    if left == right:
        return True, ""
    only_left = list((left - right).elements())[:5]
    only_right = list((right - left).elements())[:5]
    return False, f"spark-only {only_left} duckdb-only {only_right} (sizes {sum(left.values())}/{sum(right.values())})"


def assert_matches(df, root: str, sql: str, digits: int = 9) -> None:
    ok, why = same_rows(rows_of(df), duck(root, sql), digits)
    assert ok, why
