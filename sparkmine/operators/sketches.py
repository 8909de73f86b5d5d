"""Cheap-at-scale summaries: distinct counts from mergeable theta sketches, and frequent values.

A theta sketch with ``2^lg_entries`` entries keeps every hash while fewer distinct values than that have
been seen, so small groups are counted exactly; beyond, the relative standard error is about
``1/sqrt(2^lg_entries)`` (under 1% at the default 14). Sketch memory is bounded per group, and
partial sketches merge across tasks, so the count never needs a shuffle of the distinct values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_LG_ENTRIES = 14


def present(value: str) -> Column:
    """``value`` marked with a letter, because sketches skip empty strings; a missing value stays missing."""
    return F.concat(F.lit("v"), F.col(value).cast("string"))


def approx_distinct_by(df: DataFrame, group: str, value: str, out: str, lg_entries: int = DEFAULT_LG_ENTRIES) -> DataFrame:
    """Per value of ``group`` (NULL is a group), the estimated number of distinct non-NULL ``value``s."""
    estimate = F.theta_sketch_estimate(F.theta_sketch_agg(present(value), lg_entries)).cast("bigint")
    return df.groupBy(group).agg(estimate.alias(out))


def frequent_values(df: DataFrame, col: str, min_share: float, value_name: str = "value",
                    total_name: str = "total") -> DataFrame:
    """Values of ``col`` making up at least ``min_share`` of its non-NULL occurrences, with their counts.

    One scan of the data: each task pre-aggregates its rows into per-value counts before the shuffle, so
    only one row per distinct value and task moves, however skewed the values are. The per-value table is
    checkpointed, its total is read back as one number, and the share threshold becomes a plain filter.
    """
    counts = (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias(value_name))
        .agg(F.count(F.lit(1)).alias(total_name))
        .checkpoint(eager=True)
    )
    overall = counts.agg(F.sum(total_name)).first()[0] or 0
    return counts.where(F.col(total_name) >= F.lit(min_share * overall)).select(value_name, total_name)
