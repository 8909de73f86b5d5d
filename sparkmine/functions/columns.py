"""Column expressions: lenient number casts, month/day/year dates, CSV and JSON line codecs, hash splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare fraction), optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Most numbers look like this and need no further tests.
PLAIN_INTEGER = r"^[0-9]{1,9}\z"

# Month and day of one or two digits and a four-digit year, nothing before or after.
MDY_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"

# One JSON string literal and nothing else; possessive, so that long texts need no recursion.
JSON_STRING = r'(?s)\A"[^"\\\x00-\x1f]*+(?:\\.[^"\\\x00-\x1f]*+)*+"\z'

# Characters that force a CSV field to be quoted.
CSV_SPECIAL = '[,"\r\n]'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once for each row, whatever uses them afterwards.

    Spark moves filters below ``withColumn`` by repeating the column's expression in them, which costs a second run of a
    slow parser for every mention. It does not move them below a generated row.
    """
    return df.select("*", F.inline(F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))))


def lenient_int(c: Column | str) -> Column:
    """Read text as a decimal number and truncate it toward zero to a 32-bit integer.

    Surrounding white space is ignored, so ``' 6'`` gives 6 and ``'8.0'`` gives 8. Empty text, words,
    ``NaN``/``Infinity`` spellings and values outside the 32-bit range give NULL instead of failing,
    which keeps ANSI mode on for everything else.
    """
    given = _col(c)
    text = F.regexp_replace(given, r"^\s+|\s+$", "")
    # Without an exponent the digits before the point are the answer; a double would round long fractions up.
    whole = F.regexp_extract(text, r"^([+-]?[0-9]*)", 1)
    whole = F.when(whole.isin("", "+", "-"), F.lit(0)).otherwise(whole.try_cast("int"))
    number = F.when(text.rlike("[eE]"), text.try_cast("double").try_cast("int")).otherwise(whole)
    return F.when(given.rlike(PLAIN_INTEGER), given.try_cast("int")).when(text.rlike(DECIMAL_TEXT), number)


def parse_mdy_date(c: Column | str) -> Column:
    """Parse month/day/year text such as ``3/5/2018`` or ``03/05/2018``; anything else gives NULL.

    The shape check rejects other layouts and trailing text; the parser rejects impossible days.
    """
    text = _col(c)
    return F.when(text.rlike(MDY_TEXT), F.try_to_date(text, "M/d/yyyy"))


def csv_field(c: Column | str) -> Column:
    """Render one value as a CSV field: NULL is empty, special characters force quotes, quotes double."""
    text = _col(c).cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike(CSV_SPECIAL), quoted).otherwise(text), F.lit(""))


def csv_line(*cols: Column | str) -> Column:
    """Join fields into one CSV record terminated by a newline."""
    return F.concat(F.concat_ws(",", *[csv_field(c) for c in cols]), F.lit("\n"))


def encode_json_string(c: Column | str) -> Column:
    """Encode text as a JSON string literal (quotes, backslashes and control characters escaped)."""
    wrapped = F.to_json(F.array(_col(c)))
    return F.substring(wrapped, F.lit(2), F.length(wrapped) - 2)


def decode_json_string(c: Column | str) -> Column:
    """Decode a value that must be one complete JSON string literal; anything else gives NULL."""
    text = _col(c)
    return F.when(text.rlike(JSON_STRING), F.get_json_object(text, "$"))


def hash_percent(seed: str, *cols: Column | str) -> Column:
    """A stable bucket in 0..99 from the MD5 of ``seed:col1:col2...``.

    The first eight hex digits are read as an unsigned number, so the bucket is the same in any engine
    that has MD5, and all rows with equal key columns land on the same side of a split.
    """
    parts: list[Column] = [F.lit(seed)]
    for c in cols:
        parts += [F.lit(":"), _col(c).cast("string")]
    digest = F.md5(F.concat(*parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100


def format_items(c: Column | str, sep: str = ", ") -> Column:
    """Sort an array of codes and join it into one readable string; an empty array gives ``''``."""
    return F.coalesce(F.array_join(F.array_sort(_col(c)), sep), F.lit(""))
