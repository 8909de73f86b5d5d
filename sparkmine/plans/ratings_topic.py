"""Recommenders over a review topic with several partitions.

Offsets start anew in each partition, so they cannot cut the topic into segments. Records are numbered by the time they
were produced instead, over all partitions together. A stream keeps the records as they arrive; numbering
them again after new arrivals moves the late ones, and everything after them, to their place.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.operators import prepare as P
from sparkmine.operators import segments as SG
from sparkmine.operators.explore import number_rows
from sparkmine.plans.game_feed import SEGMENT_SIZE
from sparkmine.session import is_folder, path_exists, work_dir
from sparkmine.sources.tables import table_path
from sparkmine.streaming import bursts, feed

TOPIC = "partitioned_feed"
#: A burst of bad reviews: scores up to BAD_SCORE, at least BURST_REVIEWS of them, each within BURST_GAP of the one before.
BAD_SCORE, BURST_REVIEWS, BURST_GAP = 4, 10, 2 * 60 * 1_000_000
LINES_SCHEMA = "position bigint, topic_partition int, record_offset bigint, record_ts timestamp_ntz, line string, segment int"
ARRIVED_SCHEMA = "record_offset bigint, topic string, topic_partition int, record_ts timestamp_ntz, value string, part string, batch bigint"


def topic_stream(spark: SparkSession, root: str) -> DataFrame:
    """The stored topic as a stream; a table in a single file can only be streamed through its folder."""
    table = table_path(root, TOPIC)
    return feed.records_stream(spark, table) if is_folder(spark, table) else feed.records_stream(spark, root, f"{TOPIC}.parquet")


def receive(records: DataFrame, run: str, part: str = "topic") -> None:
    """Keep what a stream of records brings under ``run``; calling it again goes on where the last call ended.

    Streams with different contents need different names for their ``part``.
    """

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{run}/arrived/part={part}/batch={batch_id}")

    feed.run_available(records.writeStream.option("checkpointLocation", f"{run}/checkpoint/{part}").foreachBatch(keep))


def cut_segments(spark: SparkSession, run: str, size: int = SEGMENT_SIZE) -> DataFrame:
    """Number the distinct records received so far and write them with a folder for each segment of ``size``."""
    if not path_exists(spark, f"{run}/arrived"):
        return spark.createDataFrame([], LINES_SCHEMA)
    arrived = spark.read.schema(ARRIVED_SCHEMA).parquet(f"{run}/arrived")
    order = [F.col(c) for c in ("record_ts", "topic", "topic_partition", "record_offset")]
    numbered = number_rows(feed.distinct_records(arrived.drop("part", "batch")), order, "position", "bigint")
    numbered = numbered.withColumn("position", F.col("position") - 1)
    path = f"{run}/segments/{uuid.uuid4().hex}"
    numbered.select(
        "position", "topic_partition", "record_offset", "record_ts", feed.decoded_line("value").alias("line"),
        feed.segment_of("position", size).alias("segment"),
    ).hint("rebalance", "segment").write.partitionBy("segment").parquet(path)
    return spark.read.schema(LINES_SCHEMA).parquet(path)


def received_segments(spark: SparkSession, root: str, run_id: str | None = None, size: int = SEGMENT_SIZE) -> DataFrame:
    """Receive what is new in the stored topic and cut all of it into segments."""
    run = work_dir(spark, "ratings_topic", run_id)
    receive(topic_stream(spark, root), run)
    return cut_segments(spark, run, size)


def partitioned_feed_segments(spark: SparkSession, root: str, run_id: str | None = None, size: int = SEGMENT_SIZE) -> DataFrame:
    """Every distinct record with its position over all partitions, its segment and its decoded line."""
    return received_segments(spark, root, run_id, size).select("position", "segment", "topic_partition", "record_offset", "line")


def ratings_of(lines: DataFrame) -> DataFrame:
    """``segment, record_offset, username, title, userscore`` of the valid lines, the position as the offset."""
    lines = lines.select("segment", F.col("position").alias("record_offset"), "line")
    return P.cast_int(feed.parse_segment_lines(lines), ["userscore"]).select(
        "segment", "record_offset", "username", "title", "userscore"
    )


def update_models(models: SG.SegmentModels, lines: DataFrame, size: int = SEGMENT_SIZE) -> None:
    """Fit the segments of ``lines`` whose ratings changed."""
    models.update(ratings_of(lines), lines.groupBy("segment").agg(F.count("*").alias("records")), size)


def _fitted(spark: SparkSession, root: str, size: int) -> tuple[DataFrame, SG.SegmentModels]:
    lines = received_segments(spark, root, size=size)
    models = SG.SegmentModels(spark, f"{work_dir(spark, 'ratings_topic_models')}/models")
    update_models(models, lines, size)
    return lines, models


def segment_forward_eval(spark: SparkSession, root: str, size: int = SEGMENT_SIZE) -> DataFrame:
    """Error on each segment's ratings of the model of the segment before, beside that of its mean score."""
    lines, models = _fitted(spark, root, size)
    return forward_errors(SG.usable_ratings(ratings_of(lines)), models.factors())


def forward_errors(ratings: DataFrame, factors: DataFrame) -> DataFrame:
    """``segment, ratings, scored_rows, rmse, baseline_rmse`` for each segment whose predecessor has a model.

    Only ratings whose user and title that model knows are scored; without any, both errors are NULL.
    """
    earlier = ratings.groupBy((F.col("segment") + 1).alias("segment")).agg(F.avg("userscore").alias("usual"))
    counts = ratings.groupBy("segment").agg(F.count("*").alias("ratings")).join(earlier, "segment")
    scored = SG.predict_scores(factors.withColumn("segment", F.col("segment") + 1), ratings).join(earlier, "segment")

    def error(guess: str):
        return F.sqrt(F.avg(F.pow(F.col("userscore") - F.col(guess), F.lit(2))))

    errors = scored.groupBy("segment").agg(
        F.count("*").alias("scored_rows"), error("prediction").alias("rmse"), error("usual").alias("baseline_rmse")
    )
    return counts.join(errors, "segment", "left").select(
        "segment", "ratings", F.coalesce("scored_rows", F.lit(0)).cast("bigint").alias("scored_rows"), "rmse", "baseline_rmse"
    )


def segment_score_agreement(spark: SparkSession, root: str, size: int = SEGMENT_SIZE) -> DataFrame:
    """How far the models of consecutive segments agree on the users and titles both know."""
    return score_agreement(_fitted(spark, root, size)[1].factors())


def score_agreement(factors: DataFrame) -> DataFrame:
    """``segment, next_segment, users, titles, pairs, correlation`` for consecutive models.

    The correlation is over every user with every title. Scores are products of factors, so their sums over all pairs
    follow from the sums of each side, and no pair is ever scored.
    """
    labels = ["segment", "field", "label"]
    later = factors.select((F.col("segment") - 1).alias("segment"), "field", "label", F.col("features").alias("later"))
    both = factors.join(later, labels).select(*labels, "features", "later")
    neighbours = factors.select("segment").distinct().join(later.select("segment").distinct(), "segment")

    def agree(rows: pd.DataFrame) -> pd.DataFrame:
        sides = [rows[rows["field"] == field].sort_values("label") for field in (SG.USER, SG.TITLE)]
        users, titles = map(len, sides)
        correlation = None
        if users * titles > 1:
            (u1, t1), (u2, t2) = (
                [np.stack(side[name].to_numpy()).astype(float) for side in sides] for name in ("features", "later")
            )

            def covariance(ua, ta, ub, tb) -> float:
                mean = (ua.mean(0) @ ta.mean(0)) * (ub.mean(0) @ tb.mean(0))
                return float(((ua.T @ ub) * (ta.T @ tb)).sum() / (users * titles) - mean)

            spread = [covariance(u1, t1, u1, t1), covariance(u2, t2, u2, t2)]
            level = [np.abs(u).max() * np.abs(t).max() for u, t in ((u1, t1), (u2, t2))]
            if all(s > 1e-12 * most**2 for s, most in zip(spread, level)):
                correlation = float(np.clip(covariance(u1, t1, u2, t2) / np.sqrt(spread[0] * spread[1]), -1, 1))
        return pd.DataFrame({"segment": [rows["segment"].iloc[0]], "users": [users], "titles": [titles], "correlation": [correlation]})

    agreed = both.groupBy("segment").applyInPandas(agree, "segment int, users bigint, titles bigint, correlation double")
    users, titles = F.coalesce("users", F.lit(0)).cast("bigint"), F.coalesce("titles", F.lit(0)).cast("bigint")
    return neighbours.join(agreed, "segment", "left").select(
        "segment", (F.col("segment") + 1).alias("next_segment"), users.alias("users"), titles.alias("titles"),
        (users * titles).alias("pairs"), "correlation",
    )


def _refreshed_models(spark: SparkSession, run_id: str | None) -> tuple[str, SG.SegmentModels]:
    run = work_dir(spark, "segment_model_refresh", run_id)
    return run, SG.SegmentModels(spark, f"{run}/models")


def answer_from_stored_models(spark: SparkSession, requests: DataFrame, run_id: str) -> DataFrame:
    """Answer ``(request_id, segment, kind, user_ref, item_ref, n)`` from the models that ``segment_model_refresh`` stored.

    ``run_id`` is the one given there. The topic is not read.
    """
    return _refreshed_models(spark, run_id)[1].answer(requests)


def segment_model_refresh(
    spark: SparkSession, root: str, hours: int = 12, size: int = SEGMENT_SIZE, run_id: str | None = None
) -> DataFrame:
    """What the last ``hours`` of records change: the models that are new, refitted and kept.

    The models are fitted to the records up to then, and brought up to date with all records. With a ``run_id``, requests
    can be answered from them later.
    """
    run, models = _refreshed_models(spark, run_id)
    latest = spark.read.parquet(table_path(root, TOPIC)).agg(F.max("record_ts").alias("latest"))
    before = latest.select((F.col("latest") - F.expr(f"INTERVAL {int(hours)} HOURS")).cast("string")).first()[0]
    is_earlier = F.col("record_ts") < F.lit(before).cast("timestamp_ntz")
    for part, chosen in (("earlier", is_earlier), ("later", ~is_earlier)):
        receive(topic_stream(spark, root).where(chosen), run, part)
        update_models(models, cut_segments(spark, run, size), size)
    action = F.when(F.col("ratings_before") == 0, "new").when(F.col("changed"), "refitted").otherwise("kept")
    return models.manifest().select("segment", "ratings_before", F.col("ratings").alias("ratings_after"), action.alias("action"))


def bad_reviews(records: DataFrame) -> DataFrame:
    """The bad reviews of titles among topic records, as events for ``bursts.follow_runs``."""
    keep = ("topic", "topic_partition", "record_ts")
    scored = P.cast_int(feed.valid_reviews(feed.decode_records(records), keep), ["userscore"])
    return scored.where(F.col("title").isNotNull() & (F.col("userscore") <= BAD_SCORE)).select(
        F.concat_ws(":", "topic_partition", "record_offset", "topic").alias("id"), F.col("title").alias("key"),
        bursts.to_micros("record_ts").alias("time"), F.col("username").alias("user"),
        F.col("userscore").cast("bigint").alias("score"),
    )


def title_bad_review_bursts(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """When each game was hit by ten or more bad reviews, each within two minutes of the one before.

    With a ``run_id`` used before, only new records are read, and they change the bursts they fall into.
    """
    run = work_dir(spark, "title_bad_review_bursts", run_id)
    bursts.follow_runs(bad_reviews(topic_stream(spark, root)), run, BURST_GAP)
    return bursts.read_bursts(spark, run, BURST_GAP, BURST_REVIEWS).withColumnsRenamed({"key": "title", "events": "reviews"})
