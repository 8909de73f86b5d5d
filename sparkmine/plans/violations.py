"""Exploration jobs over the building-code violations export.

Questions answered: how big is the export, which addresses, violation types and bureaus occur, which
violations are commonest, how many cases each bureau handled, and how many citations fall on each day.
Every job reads the export with its declared schema and touches only the columns it needs, so the
Parquet scan prunes the wide free-text columns (``inspector_comments``) away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmine.functions.columns import parse_mdy_date
from sparkmine.operators import explore, grid, sketches
from sparkmine.session import work_dir
from sparkmine.sources.sinks import write_csv_export, write_table
from sparkmine.sources.tables import VIOLATIONS, read_table
from sparkmine.sources.text import AS_EXPORTED, scan_csv_export, scan_csv_inferred

TOP_N = 20
#: Side of a square in millionths of a degree, and the score from which chance is an unlikely explanation (5%).
CELL_SIZE, HOT_FROM = 5_000, 1.96


def violations(spark: SparkSession, root: str) -> DataFrame:
    """The raw export, read with the declared schema."""
    return read_table(spark, root, "violations")


def typed_violations(raw: DataFrame) -> DataFrame:
    """Typed rows: the citation date parsed from month/day/year text; nothing dropped or deduplicated."""
    return raw.select(
        "violation_id",
        parse_mdy_date("violation_date").alias("violation_date"),
        "violation_description",
        "department_bureau",
        "address",
    )


def violations_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ingest: parse citation dates and write a typed table that later jobs read instead of the text export."""
    path = out or f"{work_dir(spark, 'violations_load')}/violations"
    write_table(typed_violations(violations(spark, root)), path)
    return spark.read.parquet(path)


def violation_survey(spark: SparkSession, root: str) -> DataFrame:
    """One row: rows in the export and distinct addresses, violation types, bureaus and citation days.

    All five figures come from a single scan; NULL counts as one value where it occurs.
    """
    return survey(violations(spark, root))


def violation_survey_from_csv(spark: SparkSession, root: str) -> DataFrame:
    """The same survey of a CSV export whose column types Spark infers from the file."""
    path = write_csv_export(violations(spark, root), f"{work_dir(spark, 'violation_survey_csv')}/export")
    return survey(scan_csv_inferred(spark, path, **AS_EXPORTED))


def survey(raw: DataFrame) -> DataFrame:
    """``total_rows`` and the distinct addresses, types, bureaus and citation days of a violations table."""
    day = parse_mdy_date("violation_date")
    return raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        explore.distinct_count_with_null(F.col("address")).alias("distinct_addresses"),
        explore.distinct_count_with_null(F.col("violation_description")).alias("distinct_descriptions"),
        explore.distinct_count_with_null(F.col("department_bureau")).alias("distinct_bureaus"),
        explore.distinct_count_with_null(day).alias("distinct_dates"),
    )


def distinct_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct cited address, compared exactly."""
    return explore.distinct_values(violations(spark, root), ["address"])


def violation_description_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often each violation type occurs; the NULL type has total 0."""
    return explore.value_counts(violations(spark, root), "violation_description", "violation", "total")


def top_violations(spark: SparkSession, root: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` commonest violation types, ties broken by the text so every rank is fixed."""
    counts = violation_description_counts(spark, root)
    order = [F.col("total").desc(), F.col("violation").asc_nulls_last()]
    return explore.top_n(counts, order, n).select("rank", "violation", "total")


def bureau_case_counts(spark: SparkSession, root: str) -> DataFrame:
    """Cases per department bureau, most first; the NULL bureau has total 0 and sorts last among ties."""
    counts = explore.value_counts(violations(spark, root), "department_bureau", "bureau", "total_cases")
    order = [F.col("total_cases").desc(), F.col("bureau").asc_nulls_last()]
    return explore.number_rows(counts, order).select("rank", "bureau", "total_cases")


def daily_violation_counts(spark: SparkSession, root: str) -> DataFrame:
    """Citations per parsed day; unparseable texts share the NULL day, missing texts are not counted."""
    return explore.daily_counts(violations(spark, root), "violation_date", "violation_date", "total")


def latest_violation_days(spark: SparkSession, root: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` most recent citation days in calendar order, with their counts."""
    daily = daily_violation_counts(spark, root).where(F.col("violation_date").isNotNull())
    return explore.top_n(daily, [F.col("violation_date").desc()], n).select("rank", "violation_date", "total")


def violations_preview(spark: SparkSession, root: str, n: int = TOP_N) -> DataFrame:
    """The first ``n`` records in id order, columns as exported (date as raw text)."""
    raw = violations(spark, root).select(
        "violation_id", "violation_date", "violation_description", "department_bureau", "address"
    )
    return explore.preview(raw, n, [F.col("violation_id").asc_nulls_last()])


def violation_bad_dates(spark: SparkSession, root: str) -> DataFrame:
    """Validation report: records whose date text is present but is not a valid month/day/year date."""
    raw = violations(spark, root)
    bad = F.col("violation_date").isNotNull() & parse_mdy_date("violation_date").isNull()
    return raw.where(bad).select("violation_id", "violation_date")


def approx_distinct_addresses_by_bureau(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct cited addresses per bureau (NULL bureau included), from theta sketches."""
    raw = violations(spark, root).select(F.col("department_bureau").alias("bureau"), "address")
    return sketches.approx_distinct_by(raw, "bureau", "address", "addresses")


def approx_violation_heavy_hitters(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Violation types making up at least ``min_share`` of citations with a type, with their counts."""
    return sketches.frequent_values(violations(spark, root), "violation_description", min_share, "violation", "est_total")


def bureau_top_violations(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Each bureau's ``n`` commonest violation types (ties broken by the text), with their counts.

    Counts are pre-aggregated per (bureau, type) before ranking, so each ranking window holds one
    bureau's distinct types, not its rows; a bureau holding most citations costs no more than another.
    """
    raw = violations(spark, root).where(F.col("violation_description").isNotNull())
    counts = raw.groupBy(F.col("department_bureau").alias("bureau"), F.col("violation_description").alias("violation")).agg(
        F.count(F.lit(1)).alias("total")
    )
    order = Window.partitionBy("bureau").orderBy(F.col("total").desc(), F.col("violation").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= n).select("bureau", "rank", "violation", "total")


def yearly_violation_counts(spark: SparkSession, root: str) -> DataFrame:
    """Citations per calendar year of the parsed date; unreadable or missing dates are left out."""
    day = parse_mdy_date("violation_date")
    return (
        violations(spark, root)
        .where(day.isNotNull())
        .groupBy(F.year(day).alias("year"))
        .agg(F.count(F.lit(1)).alias("total"))
    )


def violations_from_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export the violations as CSV files and load them from there, every value as it was."""
    path = write_csv_export(violations(spark, root), f"{work_dir(spark, 'violations_csv')}/export")
    return scan_csv_export(spark, path, VIOLATIONS)


def violation_hot_spots(spark: SparkSession, root: str) -> DataFrame:
    """City squares of five thousandths of a degree that, with their neighbours, hold more violations than chance explains."""
    located = violations(spark, root).where("latitude between -90 and 90 and longitude between -180 and 180")
    cells = (
        located.select("violation_id", grid.cell_number("latitude", CELL_SIZE).alias("cell_row"), grid.cell_number("longitude", CELL_SIZE).alias("cell_col"))
        .dropDuplicates(["violation_id"])
        .groupBy(*grid.CELL)
        .agg(F.count("*").alias("violations"))
    )
    # The figures over all squares and the scores come from one stored count.
    cells = spark.read.parquet(write_table(cells, f"{work_dir(spark, 'violation_hot_spots')}/cells"))
    scored = grid.neighbourhood_scores(cells, "violations")
    return scored.withColumn("hot", F.coalesce(F.col("z_score") >= HOT_FROM, F.lit(False)))
