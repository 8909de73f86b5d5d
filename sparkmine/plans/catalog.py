"""First checks of every exploration: the size and the columns of each input table, and ad-hoc SQL over
the tables registered under their names."""

from __future__ import annotations

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.operators import explore
from sparkmine.session import work_dir
from sparkmine.sources.sinks import write_csv_export
from sparkmine.sources.tables import INPUT_TABLES, read_table
from sparkmine.sources.text import AS_EXPORTED, scan_csv_positional, scan_csv_strings

# A worked example of the SQL runner: cases per bureau for one status, column names quoted, value bound.
OPEN_CASES_BY_BUREAU = """
SELECT `department_bureau` AS bureau, COUNT(`violation_id`) AS cases
FROM violations
WHERE `violation_status` = :status
GROUP BY `department_bureau`
"""
OPEN_CASES_ARGS = MappingProxyType({"status": "OPEN"})


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows in every input table, repeats counted."""
    return explore.table_row_counts({name: read_table(spark, root, name) for name in INPUT_TABLES})


def table_schemas(spark: SparkSession, root: str) -> DataFrame:
    """Every input table's columns as stored: ``(table_name, position, name, data_type)``."""
    parts = [explore.describe_schema(spark, read_table(spark, root, name, declared=False), name) for name in INPUT_TABLES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def named_view_sql(spark: SparkSession, root: str, text: str = OPEN_CASES_BY_BUREAU,
                   args: Mapping | None = OPEN_CASES_ARGS) -> DataFrame:
    """Register the input tables as views under their names and run ``text`` with bound ``args``."""
    views = {name: read_table(spark, root, name) for name in INPUT_TABLES}
    return explore.run_sql(spark, text, views, args)


def export_profile(spark: SparkSession, root: str) -> DataFrame:
    """First look at CSV exports of unknown layout: type, filled values and distinct values of every column.

    The violations and invoice lines are exported with a header line, the game comments without one. Types come from the
    values in the files alone.
    """
    run = work_dir(spark, "export_profile")
    profiles = []
    for name, header in (("violations", True), ("invoice_lines", True), ("game_comments", False)):
        path = write_csv_export(read_table(spark, root, name), f"{run}/{name}", header=header)
        texts = scan_csv_strings(spark, path, **AS_EXPORTED) if header else scan_csv_positional(spark, path, infer=False, **AS_EXPORTED)
        profiles.append(explore.profile_columns(texts).select(F.lit(name).alias("table_name"), "*"))
    return profiles[0].unionByName(profiles[1]).unionByName(profiles[2])
