"""Preparation steps shared by the jobs: projecting and renaming, filtering, dropping incomplete rows,
lenient integer casts, and reproducible train/test splits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.functions.columns import hash_percent, lenient_int, with_computed


def project(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select, reorder and rename: ``{source column: output name}`` in output order."""
    return df.select(*[F.col(f"`{src}`").alias(out) for src, out in mapping.items()])


def cast_int(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Cast ``cols`` leniently to 32-bit integers; text that is not a number becomes NULL."""
    computed = with_computed(df, **{f"_{c}_int": lenient_int(c) for c in cols})
    return computed.select(*[F.col(f"_{c}_int").alias(c) if c in cols else F.col(c) for c in df.columns])


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL in any of ``subset`` (all columns when not given); empty strings are values."""
    return df.dropna(how="any", subset=list(subset) if subset else None)


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` equals ``value``; the value is a bound literal, never pasted into SQL text."""
    return df.where(F.col(col) == F.lit(value))


def filter_in(df: DataFrame, col: str, values: Sequence | DataFrame) -> DataFrame:
    """Rows whose ``col`` is one of ``values``.

    A Python sequence becomes an ``IN`` set (empty gives no rows); a DataFrame of values (first column)
    becomes a left-semi join, so a value list that grows with the data never passes through the driver.
    """
    if isinstance(values, DataFrame):
        keys = values.select(F.col(values.columns[0]).alias(col)).where(F.col(col).isNotNull()).distinct()
        return df.join(keys, col, "left_semi")
    if not values:
        return df.where(F.lit(False))
    return df.where(F.col(col).isin(list(values)))


def train_test_split(df: DataFrame, train_percent: int = 80, seed: int = 42, keys: Sequence[str] | None = None,
                     out: str = "is_train") -> DataFrame:
    """Mark rows for training with ``out``.

    With ``keys`` the side is decided by the MD5 of ``seed:key1:key2...`` (bucket below ``train_percent``
    trains), so all rows sharing the keys fall on one side and the split is the same in any engine and
    any partitioning. Without keys a seeded uniform draw is used, which depends on the partitioning.
    """
    if keys:
        return df.withColumn(out, hash_percent(str(seed), *keys) < train_percent)
    return df.withColumn(out, F.rand(seed) < train_percent / 100.0)
