"""The game-review feed: publishing source rows as topic records, and consuming the topic as a stream.

A record's value is one CSV line (``row,title,platform,score,comment,user`` plus a newline) encoded as a
JSON string. Consumers drop redelivered copies (same topic, partition and offset), decode the value, and
either parse it into six fields or quarantine it with a reason. The feed is cut into fixed segments of
consecutive offsets, each written to its own folder for the per-segment recommenders.

Every function that transforms records is made of column expressions only, so it works unchanged on a
batch DataFrame and on a streaming one. Stream runners checkpoint under a caller-given folder: a restart
resumes from the last committed micro-batch, and a replayed micro-batch rewrites only its own output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from sparkmine.functions.columns import csv_line, decode_json_string, encode_json_string, with_computed
from sparkmine.session import path_exists
from sparkmine.sources.tables import FEED_MESSAGES

RECORD_KEY = ["topic", "topic_partition", "record_offset"]
SEGMENT_SIZE = 100_000
#: Files that a micro-batch takes at most, so that a long backlog is worked off in steps of steady size.
FILES_PER_BATCH = 256

# The six fields of a published CSV line, in order, all read as text.
REVIEW_FIELDS = ["row_no", "title", "platform", "userscore", "comment", "username"]
REVIEW_SCHEMA = ", ".join(f"{name} string" for name in REVIEW_FIELDS)
# The parser puts records without exactly these fields into one more column. No text contains the null mark, so that
# a quoted empty field is an empty string and an unquoted one is missing.
MISFIT = "_misfit"
PARSED_SCHEMA = f"{REVIEW_SCHEMA}, {MISFIT} string"
CSV_OPTIONS = {
    "quote": '"', "escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": MISFIT, "nullValue": "\u0001"
}

# Quarantine reasons, in the order they are tested.
NOT_JSON, EMPTY, FIELD_COUNT, BAD_ROW_NO = "not_json", "empty", "field_count", "bad_row_no"


# ---------------------------------------------------------------- publishing


def publish_values(comments: DataFrame) -> DataFrame:
    """``(row_no, value)``: each source row as a JSON-encoded CSV line, ready to send to the topic."""
    line = csv_line(*REVIEW_FIELDS)
    return comments.select("row_no", encode_json_string(line).alias("value"))


def deliver_to_folder(records: DataFrame, path: str) -> str:
    """Write record values as text lines in ``row_no`` order (a range-partitioned global sort).

    The folder must not exist yet: records already delivered are never replaced.
    """
    records.orderBy("row_no").select("value").write.mode("errorifexists").text(path)
    return path


def deliver_to_kafka(records: DataFrame, servers: str, topic: str) -> None:
    """Send record values, unkeyed, to a Kafka topic; needs the Kafka connector on the classpath."""
    (
        records.orderBy("row_no")
        .select(F.col("value").cast("binary").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


# ---------------------------------------------------------------- sources


def records_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                   max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Stream stored topic records (offset, topic, partition, timestamp, value) from Parquet files."""
    reader = spark.readStream.schema(FEED_MESSAGES).option("pathGlobFilter", pattern)
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(folder)


def kafka_stream(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Stream a Kafka topic from its earliest offset, shaped like stored topic records."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
    )
    return raw.select(
        F.col("offset").alias("record_offset"),
        "topic",
        F.col("partition").alias("topic_partition"),
        F.col("timestamp").cast("timestamp_ntz").alias("record_ts"),
        F.col("value").cast("string").alias("value"),
    )


# ---------------------------------------------------------------- decoding


def distinct_records(records: DataFrame) -> DataFrame:
    """Keep one copy of each (topic, partition, offset); on a stream the seen keys live in state."""
    return records.dropDuplicates(RECORD_KEY)


def decoded_line(value: Column | str = "value") -> Column:
    """The record's text: the JSON string decoded, minus one trailing newline; NULL if not a JSON string."""
    return F.regexp_replace(decode_json_string(value), r"\n\z", "")


def classify_lines(df: DataFrame) -> DataFrame:
    """Add the parsed ``fields`` struct and a quarantine ``reason`` to rows with a ``line`` column.

    ``line`` is NULL when the value was not a JSON string. The first failing test names the reason:
    not JSON, blank line, not exactly six fields, or a first field that is not an integer (a header).
    """
    line = F.col("line")
    parsed = with_computed(df, fields=F.when(line.isNotNull(), F.from_csv(line, PARSED_SCHEMA, CSV_OPTIONS)))
    row_no = F.col("fields.row_no")
    # A line break outside quotes ends the record, so what follows is a record of its own.
    several = F.contains(line, F.lit("\n")) | F.contains(line, F.lit("\r"))
    several = several & F.regexp_replace(line, '"[^"]*+"', "").rlike(r"[\r\n]")
    integer = F.coalesce(row_no.rlike(r"^[+-]?[0-9]+$") & row_no.try_cast("bigint").isNotNull(), F.lit(False))
    reason = (
        F.when(line.isNull(), F.lit(NOT_JSON))
        .when(line.rlike(r"^\s*$"), F.lit(EMPTY))
        .when(F.col(f"fields.{MISFIT}").isNotNull() | several, F.lit(FIELD_COUNT))
        .when(~integer, F.lit(BAD_ROW_NO))
    )
    return with_computed(parsed, reason=reason)


def decode_records(records: DataFrame) -> DataFrame:
    """Add ``line``, ``fields`` and ``reason`` (NULL for valid records) to topic records."""
    return classify_lines(with_computed(records, line=decoded_line("value")))


def valid_reviews(decoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(*keep, record_offset, row_no, title, platform, userscore, comment, username)`` of valid records."""
    return decoded.where(F.col("reason").isNull()).select(
        *keep,
        "record_offset",
        F.col("fields.row_no").cast("bigint").alias("row_no"),
        *[F.col(f"fields.{name}").alias(name) for name in REVIEW_FIELDS[1:]],
    )


def quarantined(decoded: DataFrame) -> DataFrame:
    """``(record_offset, reason, value)`` of records that cannot be decoded into a review."""
    return decoded.where(F.col("reason").isNotNull()).select("record_offset", "reason", "value")


def segment_of(offset: Column | str = "record_offset", size: int = SEGMENT_SIZE) -> Column:
    """Tumbling count window over a dense offset: record ``n`` belongs to segment ``n div size``."""
    col = F.col(offset) if isinstance(offset, str) else offset
    # Subtracting the remainder first makes the division exact.
    return ((col - F.pmod(col, F.lit(size))) / F.lit(size)).cast("int")


def segment_lines(records: DataFrame, size: int = SEGMENT_SIZE) -> DataFrame:
    """``(segment, record_offset, line)`` for every record, malformed ones included (line NULL if not JSON)."""
    return records.select(
        segment_of("record_offset", size).alias("segment"), "record_offset", decoded_line("value").alias("line")
    )


def parse_segment_lines(lines: DataFrame) -> DataFrame:
    """Valid reviews among written segment lines, with their segment."""
    return valid_reviews(classify_lines(lines), keep=("segment",))


# ---------------------------------------------------------------- stream runners


def run_available(writer: DataStreamWriter) -> None:
    """Process everything available now in micro-batches, then stop; fail if the stream failed."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an output written per micro-batch under ``<path>/batch=<id>``, all micro-batches together
    (empty if none ran)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).drop("batch").select(*[c.split()[0] for c in schema.split(",")])
