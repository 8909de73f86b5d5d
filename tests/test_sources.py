"""Readers and sinks: tables round-trip through a fresh folder in each text format."""

from __future__ import annotations

import json
from pathlib import Path
from pyspark.sql import types as T
from sparkmine.sources import (
    read_table,
    scan_csv_inferred,
    scan_csv_strings,
)
from sparkmine.sources.tables import GAME_COMMENTS


def _comments(spark, root):
    return read_table(spark, root, "game_comments").orderBy("row_no")


def test_csv_with_header_round_trip(spark, sf001, scratch):
    source = _comments(spark, sf001)
    source.write.option("header", "true").option("escape", '"').csv(f"{scratch}/csv")
    inferred = scan_csv_inferred(spark, f"{scratch}/csv", multi_line=True)
    assert dict(inferred.dtypes)["row_no"] in ("int", "bigint")
    strings = scan_csv_strings(spark, f"{scratch}/csv", multi_line=True)
    assert all(t == "string" for _, t in strings.dtypes)
    declared = scan_csv_inferred(spark, f"{scratch}/csv", GAME_COMMENTS, multi_line=True)
    assert sorted(map(tuple, declared.collect()), key=lambda r: r[0]) == sorted(
        map(tuple, source.collect()), key=lambda r: r[0]
    )
