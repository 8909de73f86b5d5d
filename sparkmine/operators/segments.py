"""Per-segment recommenders: dense label dictionaries and one independent factor model per feed segment.

A segment holds at most a fixed number of consecutive feed records, so everything computed *within* a
segment (a dictionary, a model) is bounded by the segment size however long the feed grows. One Spark job fits all
changed segments side by side, a task for each; a segment's model never sees another segment's data.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmine.operators import recommend as R
from sparkmine.session import path_exists

USER, TITLE = "user", "title"
LABEL_FIELDS = {USER: "username", TITLE: "title"}
#: Scores of a segment held in memory at once when lists are made.
SCORES_AT_ONCE = 4_000_000

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("segment", T.IntegerType()),
        T.StructField("ratings", T.LongType()),
        T.StructField("users", T.LongType()),
        T.StructField("titles", T.LongType()),
        T.StructField("complete", T.BooleanType()),
        T.StructField("ratings_before", T.LongType()),
        T.StructField("changed", T.BooleanType()),
        # Checksums of the ratings behind the stored tables, and the updates that wrote these.
        T.StructField("factors_of", T.StringType()),
        T.StructField("factors_version", T.StringType()),
        T.StructField("dictionaries_of", T.StringType()),
        T.StructField("dictionaries_version", T.StringType()),
    ]
)

REJECT_NO_MODEL = "no_model_for_segment"


def label_dictionaries(ratings: DataFrame) -> DataFrame:
    """``(segment, field, label, id, rows)``: labels numbered 0, 1, 2... by row count desc, then label.

    Each field (``user`` for username, ``title``) is numbered separately within each segment. NULL labels
    are not listed. The numbering window is partitioned by (segment, field), so each window holds at most
    one segment's labels.
    """
    parts = [
        ratings.where(F.col(column).isNotNull())
        .groupBy("segment", F.col(column).alias("label"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("field", F.lit(field))
        for field, column in LABEL_FIELDS.items()
    ]
    counts = parts[0].unionByName(parts[1])
    order = Window.partitionBy("segment", "field").orderBy(F.col("rows").desc(), F.col("label").asc())
    return counts.select(
        "segment", "field", "label", (F.row_number().over(order) - 1).cast("int").alias("id"), "rows"
    )


def checksum(row_hash: Column) -> Column:
    """Aggregate that tells collections of rows apart, repeats included, whatever their order."""
    return F.concat_ws(":", F.count(row_hash), F.sum(F.shiftright(row_hash, 20)))


def usable_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings with a user name, a title and a score; the others cannot train a model."""
    return ratings.dropna(how="any", subset=["username", "title", "userscore"])


def _solve_side(own: np.ndarray, other: np.ndarray, factors: np.ndarray, scores: np.ndarray, reg: float) -> np.ndarray:
    """Least-squares factors of one side, given the factors of the other."""
    order = np.argsort(own, kind="stable")
    known, scores = factors[other[order]], scores[order]
    starts = np.flatnonzero(np.diff(own[order], prepend=-1))
    counts = np.diff(starts, append=len(own))
    squares = np.add.reduceat(known[:, :, None] * known[:, None, :], starts)
    squares += reg * counts[:, None, None] * np.eye(factors.shape[1])
    return np.linalg.solve(squares, np.add.reduceat(known * scores[:, None], starts)[:, :, None])[:, :, 0]


def fit_factors(ratings: DataFrame, rank: int = 10, iterations: int = 5, reg: float = 0.01, seed: int = 42) -> DataFrame:
    """One model per segment by alternating least squares: ``segment, field, label, features``.

    ``reg`` weighs with the number of ratings of each user and title. Repeated pairs count as separate ratings, and
    ratings without a name, title or score are left out. Equal ratings give equal factors, whatever their order.
    """

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["username", "title", "userscore"])
        users, user = np.unique(rows["username"].to_numpy(object), return_inverse=True)
        titles, title = np.unique(rows["title"].to_numpy(object), return_inverse=True)
        scores = rows["userscore"].to_numpy(float)
        # Scores are positive: factors that start out positive come much closer in a few iterations.
        of_user = np.abs(np.random.default_rng(seed).normal(size=(len(users), rank)))
        of_user /= np.linalg.norm(of_user, axis=1, keepdims=True)
        for _ in range(iterations):
            of_title = _solve_side(title, user, of_user, scores, reg)
            of_user = _solve_side(user, title, of_title, scores, reg)
        return pd.DataFrame(
            {
                "segment": rows["segment"].iloc[0],
                "field": [USER] * len(users) + [TITLE] * len(titles),
                "label": [*users, *titles],
                "features": [*of_user.astype(np.float32), *of_title.astype(np.float32)],
            }
        )

    usable = usable_ratings(ratings).select("segment", "username", "title", "userscore")
    return usable.groupBy("segment").applyInPandas(fit, "segment int, field string, label string, features array<float>")


def predict_scores(factors: DataFrame, pairs: DataFrame) -> DataFrame:
    """``pairs(segment, username, title, ...)`` with ``prediction``; pairs that the segment's model does not know go."""

    def side(name: str, features: str) -> DataFrame:
        return factors.where(F.col("field") == name).select(
            "segment", F.col("label").alias(LABEL_FIELDS[name]), F.col("features").alias(features)
        )

    products = F.zip_with("_of_user", "_of_title", lambda a, b: a.cast("double") * b.cast("double"))
    return (
        pairs.join(side(USER, "_of_user"), ["segment", "username"])
        .join(side(TITLE, "_of_title"), ["segment", "title"])
        .withColumn("prediction", F.aggregate(products, F.lit(0.0), lambda total, x: total + x))
        .drop("_of_user", "_of_title")
    )


def best_partners(factors: DataFrame, subject: str) -> DataFrame:
    """``segment, subject, rank, partner, score``: for each ``subject`` row with a ``depth``, its so many best partners.

    ``factors`` has a column ``depth``, NULL where no list is wanted. A segment is scored in one task, block by block,
    and knows at most as many users and titles as it has records.
    """

    def rank(rows: pd.DataFrame) -> pd.DataFrame:
        is_subject = rows["field"] == subject
        asked = rows[is_subject & rows["depth"].notna()].sort_values("depth")
        partners = rows[~is_subject].sort_values("label")
        empty = pd.DataFrame({"segment": [], "subject": [], "rank": [], "partner": [], "score": []})
        if asked.empty or partners.empty:
            return empty
        against = np.stack(partners["features"].to_numpy()).astype(float).T
        names = partners["label"].to_numpy()
        step = max(1, SCORES_AT_ONCE // len(names))
        parts = []
        for first in range(0, len(asked), step):
            block = asked.iloc[first : first + step]
            scores = np.stack(block["features"].to_numpy()).astype(float) @ against
            depth = int(min(block["depth"].max(), len(names)))
            best = np.sort(np.argpartition(-scores, depth - 1, axis=1)[:, :depth], axis=1)
            order = np.argsort(-np.take_along_axis(scores, best, axis=1), axis=1, kind="stable")
            best = np.take_along_axis(best, order, axis=1)
            wanted = np.arange(depth) < block["depth"].to_numpy()[:, None]
            row, place = np.nonzero(wanted)
            chosen = best[row, place]
            parts.append(
                pd.DataFrame(
                    {
                        "segment": rows["segment"].iloc[0],
                        "subject": block["label"].to_numpy()[row],
                        "rank": place + 1,
                        "partner": names[chosen],
                        "score": scores[row, chosen],
                    }
                )
            )
        return pd.concat(parts, ignore_index=True)

    return factors.groupBy("segment").applyInPandas(
        rank, "segment int, subject string, rank int, partner string, score float"
    )


@dataclass
class SegmentModels:
    """The fitted models of a feed's segments, stored under ``root``.

    ``factors`` and ``dictionaries`` are tables with a folder for each update and segment, and the manifest says which
    update holds the model of each segment. Nothing stored is ever changed: an update adds folders and then a new
    manifest, so one that breaks off leaves the models as they were.
    """

    spark: SparkSession
    root: str

    def _manifests(self) -> tuple[str | None, str]:
        """Paths of the latest complete manifest, if any, and of the next one."""
        latest, number = None, 0
        while path_exists(self.spark, f"{self.root}/manifest/{number}"):
            if path_exists(self.spark, f"{self.root}/manifest/{number}/_SUCCESS"):
                latest = f"{self.root}/manifest/{number}"
            number += 1
        return latest, f"{self.root}/manifest/{number}"

    def segments(self) -> DataFrame:
        """Every segment seen, those without a usable rating included, with what the last update did."""
        latest, _ = self._manifests()
        if latest is None:
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(latest)

    def manifest(self) -> DataFrame:
        """One row per segment with a model."""
        return self.segments().where("ratings > 0")

    def _stored(self, name: str, columns: str) -> DataFrame:
        path = f"{self.root}/{name}"
        schema = f"{columns}, version string, segment int"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema).drop("version")
        current = self.segments().select("segment", F.col(f"{name}_version").alias("version"))
        return self.spark.read.schema(schema).parquet(path).join(current, ["segment", "version"]).drop("version")

    def factors(self) -> DataFrame:
        """``segment, field, label, features`` of every model."""
        return self._stored("factors", "field string, label string, features array<float>")

    def dictionaries(self) -> DataFrame:
        """``segment, field, label, id, rows`` of every segment."""
        return self._stored("dictionaries", "field string, label string, id int, rows bigint")

    def covers(self, source: str) -> bool:
        """Whether the models are up to date with the state of the ratings that the caller named ``source``."""
        return path_exists(self.spark, f"{self.root}/covered/{source}/_SUCCESS")

    def mark_covered(self, source: str) -> None:
        """Remember that the last update took in the state of the ratings named ``source``."""
        self.spark.range(1).write.mode("overwrite").parquet(f"{self.root}/covered/{source}")

    def update(self, ratings: DataFrame, records: DataFrame, segment_size: int) -> None:
        """Fit the segments whose ratings changed since the last update; the others keep their models.

        ``ratings`` is ``(segment, record_offset, username, title, userscore)``; ``records`` gives the distinct
        records of each segment, which decide ``complete``.
        """
        ratings = ratings.select("segment", "username", "title", "userscore")
        if self._manifests()[0] is not None:
            # Most segments keep their models, and their ratings are read for the checksums only.
            self._update(ratings, records, segment_size)
            return
        # Every segment is new and its ratings are used several times: parse them once and keep them on disk meanwhile.
        ratings.persist(StorageLevel.DISK_ONLY)
        try:
            self._update(ratings, records, segment_size)
        finally:
            ratings.unpersist()

    def _update(self, ratings: DataFrame, records: DataFrame, segment_size: int) -> None:
        is_usable = F.col("username").isNotNull() & F.col("title").isNotNull() & F.col("userscore").isNotNull()
        stats = ratings.groupBy("segment").agg(
            F.count(F.when(is_usable, 1)).alias("ratings"),
            F.count_distinct(F.when(is_usable, F.col("username"))).alias("users"),
            F.count_distinct(F.when(is_usable, F.col("title"))).alias("titles"),
            checksum(F.when(is_usable, F.xxhash64("username", "title", "userscore"))).alias("factors_of"),
            # Ratings that cannot train a model still shape the dictionaries.
            checksum(F.xxhash64("username", "title")).alias("dictionaries_of"),
        )
        stored = ("factors", "dictionaries")
        before = self.segments().select(
            "segment", F.col("ratings").alias("ratings_before"), *[F.col(f"{n}_{k}").alias(f"_{n}_{k}") for n in stored for k in ("of", "version")]
        )
        update = f"v-{uuid.uuid4().hex}"
        compared = stats.join(records.select("segment", "records"), "segment", "left").join(before, "segment", "left")
        for name in stored:
            kept = F.when(F.col(f"_{name}_of") == F.col(f"{name}_of"), F.col(f"_{name}_version"))
            compared = compared.withColumn(f"{name}_version", F.coalesce(kept, F.lit(update)))
        compared = (
            compared.withColumn("complete", F.coalesce(F.col("records") == segment_size, F.lit(False)))
            .withColumn("ratings_before", F.coalesce("ratings_before", F.lit(0)).cast("bigint"))
            .withColumn("changed", F.col("factors_version") == update)
            .select(*MANIFEST_SCHEMA.names)
        )
        compared.write.parquet(f"{self.root}/comparisons/{update}")
        compared = self.spark.read.parquet(f"{self.root}/comparisons/{update}")
        for name, make in (("factors", fit_factors), ("dictionaries", label_dictionaries)):
            changed = compared.where(F.col(f"{name}_version") == update).select("segment")
            if not changed.isEmpty():
                table = make(ratings.join(changed, "segment", "left_semi"))
                table.write.partitionBy("segment").parquet(f"{self.root}/{name}/version={update}")
        compared.write.parquet(self._manifests()[1])

    # ------------------------------------------------------------ serving

    def top_titles_per_user(self, n: int) -> DataFrame:
        """``(segment, username, rank, title, score)`` for every user of every segment model."""
        wanted = self.factors().withColumn("depth", F.when(F.col("field") == USER, F.lit(n)))
        return best_partners(wanted, USER).withColumnsRenamed({"subject": "username", "partner": "title"})

    def top_users_per_title(self, n: int) -> DataFrame:
        """``(segment, title, rank, username, score)`` for every title of every segment model."""
        wanted = self.factors().withColumn("depth", F.when(F.col("field") == TITLE, F.lit(n)))
        return best_partners(wanted, TITLE).withColumnsRenamed({"subject": "title", "partner": "username"})

    def rejected_requests(self, requests: DataFrame) -> DataFrame:
        """``(request_id, segment, reason)`` for requests naming a segment that has no model."""
        missing = requests.join(self.manifest().select("segment"), "segment", "left_anti")
        return missing.select("request_id", "segment", F.lit(REJECT_NO_MODEL).alias("reason"))

    def answer(self, requests: DataFrame) -> DataFrame:
        """Answer ``(request_id, segment, kind, user_ref, item_ref, n)`` requests with labels.

        Each request goes to the model of its segment, and unknown labels give no rows. A list is made once for each
        user or title asked for, as long as the longest request for it, and then joined to the requests.
        """
        factors = self.factors()
        columns = ["request_id", "rank", "username", "title", "score"]
        named = requests.withColumnsRenamed({"user_ref": "username", "item_ref": "title"})
        pairs = named.where(F.col("kind") == R.PAIR_SCORE).select("request_id", "segment", "username", "title")
        answers = predict_scores(factors, pairs).select(
            "request_id", F.lit(1).alias("rank"), "username", "title", F.col("prediction").cast("float").alias("score")
        )
        for kind, subject, partner in ((R.ITEMS_FOR_USER, USER, TITLE), (R.USERS_FOR_ITEM, TITLE, USER)):
            label = LABEL_FIELDS[subject]
            asked = named.where((F.col("kind") == kind) & (F.col("n") > 0)).select("request_id", "segment", label, "n")
            depths = asked.groupBy("segment", F.lit(subject).alias("field"), F.col(label).alias("label")).agg(
                F.max("n").alias("depth")
            )
            wanted = factors.join(asked.select("segment"), "segment", "left_semi").join(
                depths, ["segment", "field", "label"], "left"
            )
            lists = best_partners(wanted, subject).withColumnsRenamed(
                {"subject": label, "partner": LABEL_FIELDS[partner]}
            )
            answers = answers.unionByName(asked.join(lists, ["segment", label]).where("rank <= n").select(*columns))
        return answers
