"""Exploration operators: counts, distinct values, frequency tables, daily series, rankings and schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmine.functions.columns import DECIMAL_TEXT, parse_mdy_date


def row_count(df: DataFrame, name: str = "total") -> DataFrame:
    """One row with the number of rows of ``df``, repeats counted."""
    return df.agg(F.count(F.lit(1)).alias(name))


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One ``(table_name, total)`` row per named table.

    Each count is a separate scan that reads no column at all (Parquet answers it from footers),
    and the union of one-row aggregates is trivially small.
    """
    parts = [row_count(df).select(F.lit(name).alias("table_name"), F.col("total")) for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def describe_schema(spark: SparkSession, df: DataFrame, table_name: str | None = None) -> DataFrame:
    """The columns of ``df`` as a table: ``(position, name, data_type)``, plus ``table_name`` when given.

    Only the schema travels through the driver; it is metadata whose size is the column count.
    """
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    fields = [
        T.StructField("position", T.IntegerType(), False),
        T.StructField("name", T.StringType(), False),
        T.StructField("data_type", T.StringType(), False),
    ]
    if table_name is not None:
        rows = [(table_name, *r) for r in rows]
        fields = [T.StructField("table_name", T.StringType(), False), *fields]
    return spark.createDataFrame(rows, T.StructType(fields))


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``cols``; NULL is a value like any other."""
    return df.select(*cols).distinct()


def value_counts(df: DataFrame, col: str, value_name: str = "value", total_name: str = "total") -> DataFrame:
    """How often each value of ``col`` occurs.

    ``count(col)`` counts only non-NULL values, so the NULL value forms its own row with total 0, as a
    ``GROUP BY c`` with ``COUNT(c)`` does. Partial aggregation runs before the shuffle, so only one row
    per distinct value and task crosses the network however skewed the values are.
    """
    return df.groupBy(F.col(col).alias(value_name)).agg(F.count(col).alias(total_name))


def daily_counts(df: DataFrame, col: str, date_name: str = "date", total_name: str = "total") -> DataFrame:
    """Rows per parsed month/day/year date of ``col``; texts that do not parse share the NULL date.

    ``count(col)`` skips missing texts, so the NULL-date row counts unparseable texts only.
    """
    return df.groupBy(parse_mdy_date(col).alias(date_name)).agg(F.count(col).alias(total_name))


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "rank", kind: str = "int") -> DataFrame:
    """Number all rows 1, 2, 3... in ``order`` without moving the data to a single partition.

    The rows are range-partitioned and sorted by ``order``; each row's number is its position inside
    its partition plus the number of rows in all earlier partitions. Only one count per partition is
    combined centrally, so the work stays spread however many rows there are.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row_id"),
    ).withColumn("_local", F.col("_row_id") - F.shiftleft(F.col("_part").cast("bigint"), 33))
    # Range boundaries are sampled anew each time they are computed: counting and numbering must share one copy.
    tagged = tagged.checkpoint(eager=True)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, (F.col("_before") + F.col("_local") + 1).cast(kind)).drop(
        "_part", "_row_id", "_local", "_before"
    )


def top_n(df: DataFrame, order: Sequence[Column], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their position 1..n.

    ``orderBy().limit()`` plans as a bounded top-k per task, so at most ``n`` rows per task are kept and
    the final numbering runs over ``n`` rows only.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def preview(df: DataFrame, n: int = 20, order_by: Sequence[Column] | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` when given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def distinct_count_with_null(col: Column) -> Column:
    """Distinct values of ``col`` with NULL counted as one value when it occurs."""
    return F.count_distinct(col) + F.coalesce(F.max(F.when(col.isNull(), 1).otherwise(0)), F.lit(0))


def run_sql(spark: SparkSession, text: str, views: Mapping[str, DataFrame], args: Mapping | None = None) -> DataFrame:
    """Register ``views`` as temporary views and run ``text`` over them with bound parameters.

    Parameters are passed as named markers (``:name``) so values are never pasted into SQL text; column
    names with spaces are quoted with backticks in ``text``.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=dict(args) if args else None)


def profile_columns(texts: DataFrame) -> DataFrame:
    """``position, name, inferred_type, filled, distinct_values`` of each column of a table of texts.

    The type is the first of bigint, double, timestamp and string that fits all values; a column without any is a string.
    Equal values are brought together first, so that a value in a third of all rows is tested once.
    """
    columns = texts.sparkSession.createDataFrame(list(enumerate(texts.columns, 1)), "position int, name string")
    cells = texts.select(F.posexplode(F.array(*[F.col(f"`{name}`") for name in texts.columns])).alias("position", "value"))
    values = cells.where("value is not null").groupBy((F.col("position") + 1).alias("position"), "value").agg(F.count("*").alias("times"))
    value = F.col("value")
    fits = {
        "bigint": value.rlike(r"^[+-]?[0-9]+\z") & value.try_cast("bigint").isNotNull(),
        "double": value.rlike(DECIMAL_TEXT) & ~value.endswith("\n"),
        "timestamp": value.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[T ][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?\z") & value.try_cast("timestamp_ntz").isNotNull(),
    }
    profiles = values.groupBy("position").agg(
        *[F.every(test).alias(f"_{name}") for name, test in fits.items()],
        F.sum("times").alias("filled"), F.count("*").alias("distinct_values"),
    )
    first = F.coalesce(*[F.when(F.col(f"_{name}"), name) for name in fits], F.lit("string"))
    counts = [F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("filled", "distinct_values")]
    return columns.join(profiles, "position", "left").select("position", "name", first.alias("inferred_type"), *counts)
