"""Stream-fed game recommendations: publish reviews to a topic, consume it into segments, fit one model
per segment and answer requests against the segment they name.

One consumer stream does all record handling: it drops redelivered copies (checking only the segments a
micro-batch touches, so it keeps no ever-growing state), decodes each value, writes valid reviews and
quarantined records, counts records per segment, and writes every record's line into the folder of its
segment. Each micro-batch writes only under its own batch id, so a
replayed batch replaces its own output, and the checkpoint makes a restart resume where the last committed
batch ended, filling a half-written segment without loss or repeats.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmine.functions.columns import lenient_int
from sparkmine.operators import prepare as P
from sparkmine.operators import recommend as R
from sparkmine.operators import segments as SG
from sparkmine.operators.sketches import present
from sparkmine.session import any_match, count_matches, is_folder, path_exists, work_dir
from sparkmine.sources.tables import read_table, table_path
from sparkmine.streaming import feed

SEGMENT_SIZE = feed.SEGMENT_SIZE
TOP_N = 10
SKETCH_LG_ENTRIES = 14

REVIEWS_SCHEMA = (
    "record_offset bigint, row_no bigint, title string, platform string, userscore string, comment string, "
    "username string"
)
QUARANTINE_SCHEMA = "record_offset bigint, reason string, value string"
HOURS_SCHEMA = "hour timestamp_ntz, title string, reviews bigint, scored bigint, score_sum bigint"
SEGMENT_LINES_SCHEMA = (
    "topic string, topic_partition int, record_offset bigint, line string, segment int, batch bigint"
)


# ---------------------------------------------------------------- publishing


def game_comments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "game_comments")


def feed_publish(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Source rows as topic records ``(row_no, value)``, delivered to a folder in row order."""
    records = feed.publish_values(game_comments(spark, root))
    feed.deliver_to_folder(records, out or f"{work_dir(spark, 'feed_publish')}/topic")
    return records


def game_scores_clean(spark: SparkSession, root: str) -> DataFrame:
    """The source rows as ratings: user, title and the score cast leniently to an integer."""
    return game_comments(spark, root).select(
        "row_no", "username", "title", lenient_int("userscore").alias("userscore")
    )


# ---------------------------------------------------------------- consuming


def stored_records(spark: SparkSession, root: str) -> DataFrame:
    """The topic as the consumer receives it, replayed as a stream from the stored records table.

    A table is a folder of part files, or a single file; a single file can only be streamed through its folder.
    """
    table = table_path(root, "feed_messages")
    if is_folder(spark, table):
        return feed.records_stream(spark, table)
    return feed.records_stream(spark, root, pattern=table_path("", "feed_messages").lstrip("/"))


def not_yet_written(records: DataFrame, segments_path: str, batch_id: int) -> DataFrame:
    """``records`` without those that other micro-batches have written to their segments."""
    spark = records.sparkSession
    touched = [r["segment"] for r in records.select("segment").distinct().collect()]
    # Only the touched segments' folders are listed and read, not the whole feed.
    folders = [f"{segments_path}/segment={s}" for s in touched]
    folders = [f for f in folders if path_exists(spark, f)]
    if not folders:
        return records
    written = (
        spark.read.schema(SEGMENT_LINES_SCHEMA)
        .option("basePath", segments_path)
        .parquet(*folders)
        .where(F.col("batch") != batch_id)
        .select(*feed.RECORD_KEY)
    )
    return records.join(written, feed.RECORD_KEY, "left_anti")


def consume(records: DataFrame, run: str, size: int = SEGMENT_SIZE,
            more: dict[str, Callable[[DataFrame], DataFrame]] | None = None) -> None:
    """Run the consumer over ``records`` (a stream) until everything available is processed.

    Outputs under ``run``: ``segments/segment=<n>/batch=<id>/``, ``reviews/``, ``quarantine/`` and
    ``progress/`` (records per segment added by each micro-batch). Redelivered copies are dropped without
    any stream state: within a micro-batch by key, and against earlier micro-batches by an anti-join with
    the records already written to the segments the micro-batch touches. Segments are partition folders,
    so that read is pruned to at most a few segments' worth of rows, however long the feed.

    ``more`` names further outputs, each made from the new decoded records of a micro-batch, in which only
    quarantined records have their raw ``value``. A run has to name the same ones each time, as records are
    consumed once only.
    """
    spark = records.sparkSession
    outputs = {"reviews": feed.valid_reviews, "quarantine": feed.quarantined, "progress": segment_record_counts, **(more or {})}
    segments_path = f"{run}/segments"
    tagged = records.withColumn("segment", feed.segment_of("record_offset", size))

    def write(batch: DataFrame, batch_id: int) -> None:
        local = feed.distinct_records(batch)
        # In a new run nothing is written yet that a record could be a copy of.
        resumed = path_exists(spark, segments_path)
        if resumed:
            local.persist()
        decoded = None
        try:
            fresh = not_yet_written(local, segments_path, batch_id) if resumed else local
            # The raw value is written for quarantined records only; for the others their line and fields are enough.
            value = F.when(F.col("reason").isNotNull(), F.col("value"))
            decoded = feed.decode_records(fresh).withColumn("value", value).persist()
            (
                decoded.select(*feed.RECORD_KEY, "line", "segment", F.lit(batch_id).cast("bigint").alias("batch"))
                .hint("rebalance", "segment")  # else every task writes a file for every segment
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("segment", "batch")
                .parquet(segments_path)
            )
            for name, rows in outputs.items():
                rows(decoded).write.mode("overwrite").parquet(f"{run}/{name}/batch={batch_id}")
        finally:
            if decoded is not None:
                decoded.unpersist()
            if resumed:
                local.unpersist()

    writer = tagged.writeStream.option("checkpointLocation", f"{run}/checkpoint/consume").foreachBatch(write)
    feed.run_available(writer)


def read_progress(spark: SparkSession, run: str, size: int = SEGMENT_SIZE) -> DataFrame:
    """Records per segment so far (summed over micro-batches) and whether the segment is complete."""
    added = feed.read_batches(spark, f"{run}/progress", "segment int, records bigint")
    totals = added.groupBy("segment").agg(F.sum("records").cast("bigint").alias("records"))
    return totals.withColumn("complete", F.col("records") == size)


def consume_stored_feed(spark: SparkSession, root: str, run_id: str | None = None, size: int = SEGMENT_SIZE) -> str:
    """Consume the stored topic records of ``root`` and return the folder of the run.

    With a ``run_id`` used before, only records that are new since then are consumed. Runs with different segment sizes
    are kept apart.
    """
    run = work_dir(spark, f"game_feed/segments-of-{size}", run_id)
    consume(stored_records(spark, root), run, size)
    return run


def read_reviews(spark: SparkSession, run: str) -> DataFrame:
    return feed.read_batches(spark, f"{run}/reviews", REVIEWS_SCHEMA)


def read_quarantine(spark: SparkSession, run: str) -> DataFrame:
    return feed.read_batches(spark, f"{run}/quarantine", QUARANTINE_SCHEMA)


def read_segment_lines(spark: SparkSession, run: str) -> DataFrame:
    """Every written segment, whatever its number: ``(segment, record_offset, line)``."""
    path = f"{run}/segments"
    if not path_exists(spark, path):
        return spark.createDataFrame([], "segment int, record_offset bigint, line string")
    return spark.read.schema(SEGMENT_LINES_SCHEMA).parquet(path).select("segment", "record_offset", "line")


def ratings_from_segments(lines: DataFrame) -> DataFrame:
    """``(segment, record_offset, username, title, userscore)`` from segment lines, parsed with the
    declared six-field schema; the score is cast leniently."""
    reviews = P.cast_int(feed.parse_segment_lines(lines), ["userscore"])
    return reviews.select("segment", "record_offset", "username", "title", "userscore")


def segment_record_counts(lines: DataFrame) -> DataFrame:
    return lines.groupBy("segment").agg(F.count(F.lit(1)).alias("records"))


# ---------------------------------------------------------------- jobs over the stored feed


def feed_decode(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Valid reviews of the feed, one per distinct record, decoded and parsed into six fields."""
    return read_reviews(spark, consume_stored_feed(spark, root, run_id))


def feed_quarantine(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Feed records that cannot be decoded into a review, with the reason and the raw value."""
    return read_quarantine(spark, consume_stored_feed(spark, root, run_id))


def feed_segments(spark: SparkSession, root: str, run_id: str | None = None, size: int = SEGMENT_SIZE) -> DataFrame:
    """Every distinct record with its segment and decoded line, read back from the segment folders."""
    return read_segment_lines(spark, consume_stored_feed(spark, root, run_id, size))


def feed_segment_progress(spark: SparkSession, root: str, run_id: str | None = None, size: int = SEGMENT_SIZE) -> DataFrame:
    """Running record count of each segment after the whole stream, and whether it is complete."""
    return read_progress(spark, consume_stored_feed(spark, root, run_id, size), size)


def segment_ratings(spark: SparkSession, root: str, run_id: str | None = None, size: int = SEGMENT_SIZE) -> DataFrame:
    """The written segments read back as ratings ``(segment, record_offset, username, title, userscore)``."""
    return ratings_from_segments(read_segment_lines(spark, consume_stored_feed(spark, root, run_id, size)))


def hourly_scores(decoded: DataFrame) -> DataFrame:
    """Reviews, scored reviews and the sum of their scores for each clock hour and title, from decoded records."""
    score = F.col("userscore").cast("bigint")
    return (
        P.cast_int(feed.valid_reviews(decoded, keep=("record_ts",)), ["userscore"])
        .groupBy(F.window("record_ts", "1 hour")["start"].alias("hour"), "title")
        .agg(F.count("*").alias("reviews"), F.count(score).alias("scored"), F.sum(score).alias("score_sum"))
    )


def title_hourly_scores(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Reviews and mean score of each title in each hour, late reviews included.

    Every micro-batch adds the counts and sums of its new records, and reading adds these up. So a review counts in its
    hour however late it comes, and the stream holds no hour open in memory for it.
    """
    run = work_dir(spark, "title_hourly_scores", run_id)
    consume(stored_records(spark, root), run, more={"hours": hourly_scores})
    return read_hourly_scores(spark, run)


def read_hourly_scores(spark: SparkSession, run: str) -> DataFrame:
    """``(hour, title, reviews, scored, mean_score)`` over all micro-batches of ``run``."""
    added = feed.read_batches(spark, f"{run}/hours", HOURS_SCHEMA)
    reviews, scored = (F.sum(name).cast("bigint") for name in ("reviews", "scored"))
    return added.groupBy("hour", "title").agg(
        reviews.alias("reviews"), scored.alias("scored"), F.try_divide(F.sum("score_sum"), scored).alias("mean_score")
    )


def approx_segment_audience(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Estimated distinct users and titles per segment from mergeable theta sketches.

    Sketches are exact up to 2^14 distinct values and within about 1% beyond, in one pass with memory
    bounded per segment, so sizing the models never needs an exact distinct over the feed.
    """
    ratings = segment_ratings(spark, root, run_id)
    return ratings.groupBy("segment").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(present("username"), SKETCH_LG_ENTRIES)).cast("bigint").alias("users"),
        F.theta_sketch_estimate(F.theta_sketch_agg(present("title"), SKETCH_LG_ENTRIES)).cast("bigint").alias("titles"),
    )


def fit_segment_models(spark: SparkSession, run: str, size: int = SEGMENT_SIZE) -> SG.SegmentModels:
    """Fit (or refit where the ratings changed) one model per written segment of ``run``.

    Without new records since the last call, the stored models are returned and no segment is read.
    """
    models = SG.SegmentModels(spark, f"{run}/segment_models")
    consumed = f"batches-{count_matches(spark, f'{run}/progress/batch=*/_SUCCESS')}"
    if models.covers(consumed):
        return models
    lines = read_segment_lines(spark, run)
    # Records per segment come from the consumer's small progress table, not another scan of the lines.
    models.update(ratings_from_segments(lines), read_progress(spark, run, size).select("segment", "records"), size)
    models.mark_covered(consumed)
    return models


def _fitted(spark: SparkSession, root: str, run_id: str | None = None) -> SG.SegmentModels:
    """Models of the stored feed. With a ``run_id`` used before, only new records and changed segments cost work."""
    return fit_segment_models(spark, consume_stored_feed(spark, root, run_id))


def segment_dictionaries(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Per segment and field, labels numbered densely by frequency, as saved beside each model."""
    return _fitted(spark, root, run_id).dictionaries().select("segment", "field", "label", "id", "rows")


def segment_models_fit(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """The manifest: per segment, ratings, distinct users and titles used, and completeness."""
    return _fitted(spark, root, run_id).manifest().select("segment", "ratings", "users", "titles", "complete")


def segment_top_titles_per_user(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Top ten titles for every user of every segment model, by label."""
    return _fitted(spark, root, run_id).top_titles_per_user(TOP_N).select("segment", "username", "rank", "title", "score")


def segment_top_users_per_title(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Top ten users for every title of every segment model, by label."""
    return _fitted(spark, root, run_id).top_users_per_title(TOP_N).select("segment", "title", "rank", "username", "score")


def game_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rec_requests").where(F.col("source") == "game").select(
        "request_id", "segment", "kind", "user_ref", "item_ref", "n"
    )


def answer_game_requests(spark: SparkSession, models: SG.SegmentModels, requests: DataFrame, run: str) -> DataFrame:
    """Answers for requests whose segment has a model; the rest are written to ``run/rejected_requests``."""
    models.rejected_requests(requests).write.mode("overwrite").parquet(f"{run}/rejected_requests")
    return models.answer(requests)


def segment_request_answers(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Answer every game request against the model of the segment it names, with labels.

    Requests that name the same ``run_id`` later are answered from the stored models.
    """
    run = consume_stored_feed(spark, root, run_id)
    models = fit_segment_models(spark, run)
    return answer_game_requests(spark, models, game_requests(spark, root), run)


def game_recommender_eval(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Held-out RMSE on the lowest-numbered segment: hash split on ``42:user:title``, fit, score."""
    run = consume_stored_feed(spark, root, run_id)
    ratings = SG.usable_ratings(ratings_from_segments(read_segment_lines(spark, run)))
    first = ratings.agg(F.min("segment")).first()[0]
    if first is None:
        return spark.createDataFrame([], "segment int, rmse double, scored_rows bigint")
    split = P.train_test_split(ratings.where(F.col("segment") == first), 80, 42, keys=["username", "title"])
    scored = SG.predict_scores(SG.fit_factors(split.where("is_train")), split.where(~F.col("is_train")))
    return R.rmse(scored, "userscore").select(F.lit(first).alias("segment"), "rmse", "scored_rows")


def stream_to_recommendations(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Whole stream-fed job: publish the source rows, consume the topic into segments (quarantining
    malformed records), refit changed segment models and answer every game request.

    Passing the same ``run_id`` again resumes the consumer from its checkpoint, picks up segments written
    since the last run, refits only segments whose ratings changed, and rejects requests for segments
    that have no model.
    """
    run = work_dir(spark, "stream_to_recommendations", run_id)
    topic = f"{run}/topic"
    if not any_match(spark, f"{topic}/*/_SUCCESS"):
        # A resumed run finds the rows already published and never sends them twice. A delivery that broke off
        # has no success mark; its folder is left alone and the rows are delivered in full to another.
        feed.deliver_to_folder(feed.publish_values(game_comments(spark, root)), f"{topic}/{uuid.uuid4().hex}")
    consume(stored_records(spark, root), run)
    models = fit_segment_models(spark, run)
    return answer_game_requests(spark, models, game_requests(spark, root), run)


def feed_segment_lag(spark: SparkSession, root: str, size: int = SEGMENT_SIZE) -> DataFrame:
    """Per segment: record count, first and last record time, how many records were stored after a
    later-stamped one, and the largest such lag in seconds - the lateness a time-based consumer must allow.

    Redelivered copies count once. The running maximum is a window over one segment's offsets, so each
    window holds at most one segment of records.
    """
    records = feed.distinct_records(read_table(spark, root, "feed_messages")).select(
        feed.segment_of("record_offset", size).alias("segment"), "record_offset", "record_ts"
    )
    earlier = Window.partitionBy("segment").orderBy("record_offset").rowsBetween(Window.unboundedPreceding, -1)
    # Differences of wall-clock timestamps without time zone, so no session time zone shifts them.
    lag_micros = F.timestamp_diff("MICROSECOND", F.col("record_ts"), F.max("record_ts").over(earlier))
    with_lag = records.withColumn("lag", F.when(lag_micros > 0, lag_micros))
    return with_lag.groupBy("segment").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("record_ts").alias("first_ts"),
        F.max("record_ts").alias("last_ts"),
        F.count("lag").alias("late_records"),
        (F.coalesce(F.max("lag"), F.lit(0)) / F.lit(1_000_000.0)).alias("max_lag_seconds"),
    )
