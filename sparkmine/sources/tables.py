"""Declared schemas of the raw exports and a reader for a folder of Parquet tables.

Declaring the schema means Spark never runs an inference pass over the data, and a column that changes
type upstream fails loudly at the scan instead of silently changing query results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sparkmine.session import path_exists
from sparkmine.sources.text import scan_csv_export

VIOLATIONS = T.StructType(
    [
        T.StructField("violation_id", T.LongType()),
        T.StructField("violation_date", T.StringType()),
        T.StructField("violation_code", T.StringType()),
        T.StructField("violation_status", T.StringType()),
        T.StructField("violation_description", T.StringType()),
        T.StructField("inspector_comments", T.StringType()),
        T.StructField("department_bureau", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

INVOICE_LINES = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
    ]
)

GARMENT_RATINGS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("rating", T.StringType()),
        T.StructField("fit", T.StringType()),
        T.StructField("bust_size", T.StringType()),
        T.StructField("weight", T.StringType()),
        T.StructField("rented_for", T.StringType()),
        T.StructField("review_text", T.StringType()),
        T.StructField("body_type", T.StringType()),
        T.StructField("review_summary", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("height", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("age", T.StringType()),
        T.StructField("review_date", T.StringType()),
    ]
)

GAME_COMMENTS = T.StructType(
    [
        T.StructField("row_no", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("userscore", T.StringType()),
        T.StructField("comment", T.StringType()),
        T.StructField("username", T.StringType()),
    ]
)

FEED_MESSAGES = T.StructType(
    [
        T.StructField("record_offset", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("record_ts", T.TimestampNTZType()),
        T.StructField("value", T.StringType()),
    ]
)

PROBE_BASKETS = T.StructType(
    [
        T.StructField("basket_id", T.StringType()),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)

REC_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("segment", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField("user_ref", T.StringType()),
        T.StructField("item_ref", T.StringType()),
        T.StructField("n", T.IntegerType()),
    ]
)

# The raw inputs of the exploration, clustering, market-basket and recommendation jobs, by table name.
SCHEMAS: dict[str, T.StructType] = {
    "violations": VIOLATIONS,
    "invoice_lines": INVOICE_LINES,
    "garment_ratings": GARMENT_RATINGS,
    "game_comments": GAME_COMMENTS,
    "feed_messages": FEED_MESSAGES,
    "probe_baskets": PROBE_BASKETS,
    "rec_requests": REC_REQUESTS,
}

INPUT_TABLES: tuple[str, ...] = tuple(SCHEMAS)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, declared: bool = True) -> DataFrame:
    """Read table ``name`` from the folder ``root``.

    With ``declared`` the known schema is imposed (no inference, no footer schema merge); otherwise the
    table is read as stored, which is what schema reports want to see. A table that is there only as a CSV export,
    ``<name>.csv``, is read from that, always with its known schema.
    """
    export = f"{root.rstrip('/')}/{name}.csv"
    if name in SCHEMAS and path_exists(spark, export) and not path_exists(spark, table_path(root, name)):
        return scan_csv_export(spark, export, SCHEMAS[name])
    reader = spark.read
    if declared and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
