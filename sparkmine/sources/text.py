"""Readers for row-oriented text exports: CSV with or without a header, and JSON lines.

Every reader takes an optional schema. Without one it falls back to the behaviour the original
exports were read with (inferred or all-string columns); with one, Spark skips the inference pass,
which on a large export is a full extra scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Options that make quoted fields with commas and doubled quotes parse as one field. Pass ``multi_line`` for exports
# whose fields contain line breaks; Spark then reads each file in one task.
QUOTED_CSV = {"quote": '"', "escape": '"'}

# Exports that give every value back as it was.
CSV_EXPORT = {
    "header": "true", "lineSep": "\n", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", **QUOTED_CSV,
}

#: Reads such exports without declared types. No text contains the null mark; without it, quoted empty fields would be missing.
AS_EXPORTED = {**CSV_EXPORT, "multiLine": "true", "nullValue": "\u0001"}


def scan_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A CSV export with a header line, read with its declared ``schema``.

    Empty fields are missing values, ``""`` is an empty text, and fields may hold line breaks.
    """
    return spark.read.schema(schema).options(mode="FAILFAST", **AS_EXPORTED).csv(path)


def scan_csv_inferred(
    spark: SparkSession, path: str, schema: T.StructType | None = None, multi_line: bool = False, **options: str
) -> DataFrame:
    """CSV with a header line; column types are inferred unless ``schema`` is given."""
    reader = spark.read.options(**{"multiLine": multi_line, **QUOTED_CSV, **options, "header": "true"})
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def scan_csv_strings(spark: SparkSession, path: str, multi_line: bool = False, **options: str) -> DataFrame:
    """CSV with a header line, every column kept as text."""
    return spark.read.options(**{"multiLine": multi_line, **QUOTED_CSV, **options, "header": "true", "inferSchema": "false"}).csv(path)


def scan_csv_positional(
    spark: SparkSession, path: str, schema: T.StructType | None = None, multi_line: bool = False, infer: bool = True, **options: str
) -> DataFrame:
    """Headerless CSV; columns are ``_c0``, ``_c1``, ... unless ``schema`` names them.

    Without a schema types are inferred, or all columns are text if ``infer`` is off.
    """
    reader = spark.read.options(**{"multiLine": multi_line, **QUOTED_CSV, **options, "header": "false"})
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", infer)
    return reader.csv(path)


def scan_json(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """JSON lines; with ``schema`` only the declared fields are read and nothing is inferred."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
