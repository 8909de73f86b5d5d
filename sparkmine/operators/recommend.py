"""Recommendation operators on explicit ratings, built on MLlib's blocked alternating least squares.

Everything stays distributed: factors are learned block by block, top-N lists come from MLlib's blocked
scoring (never a materialised users x items table on one machine), and request answering is a join of
the request table against the recommendations or the factor tables.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ITEMS_FOR_USER = "items_for_user"
USERS_FOR_ITEM = "users_for_item"
PAIR_SCORE = "pair_score"

# Factor blocks on each side. The sums inside a fit follow the blocks, so a fixed number gives the same factors on any
# cluster; raise it for ratings of which an eighth is too much for one task.
ALS_BLOCKS = 8


def fit_als(ratings: DataFrame, user_col: str, item_col: str, rating_col: str, rank: int = 10, max_iter: int = 5,
            reg_param: float = 0.01, seed: int = 42, blocks: int = ALS_BLOCKS) -> ALSModel:
    """Explicit-feedback ALS; pairs with an unknown user or item are dropped when scoring.

    The seed and the block count are pinned, so a refit on the same ratings gives the same factors. Repeated (user, item) pairs count as separate observations.
    """
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg_param,
        userCol=user_col,
        itemCol=item_col,
        ratingCol=rating_col,
        coldStartStrategy="drop",
        seed=seed,
        numUserBlocks=blocks,
        numItemBlocks=blocks,
    )
    return als.fit(ratings.select(user_col, item_col, rating_col))


def factor_table(model: ALSModel) -> DataFrame:
    """Both factor tables as ``(side, id, features)`` with side ``user`` or ``item``."""
    users = model.userFactors.select(F.lit("user").alias("side"), "id", "features")
    items = model.itemFactors.select(F.lit("item").alias("side"), "id", "features")
    return users.unionByName(items)


def predict(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """Score (user, item) rows by the factor dot product into ``prediction``; unknown ids are dropped."""
    return model.transform(pairs)


def rmse(predictions: DataFrame, rating_col: str, prediction_col: str = "prediction") -> DataFrame:
    """One row: root of the mean squared error, and the number of scored rows."""
    err = F.col(rating_col).cast("double") - F.col(prediction_col).cast("double")
    return predictions.agg(
        F.sqrt(F.avg(err * err)).alias("rmse"), F.count(F.lit(1)).alias("scored_rows")
    )


def _flatten(recs: DataFrame, subject: str, other: str, subject_out: str, other_out: str) -> DataFrame:
    exploded = recs.select(F.col(subject).alias(subject_out), F.posexplode("recommendations").alias("pos", "rec"))
    return exploded.select(
        subject_out,
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col(f"rec.{other}").alias(other_out),
        F.col("rec.rating").cast("float").alias("score"),
    )


def top_items_for_all_users(model: ALSModel, n: int, user_out: str, item_out: str) -> DataFrame:
    """``(user, rank, item, score)``: every user's ``n`` best-scoring items, already-rated ones included."""
    recs = model.recommendForAllUsers(n)
    return _flatten(recs, model.getUserCol(), model.getItemCol(), user_out, item_out)


def top_users_for_all_items(model: ALSModel, n: int, item_out: str, user_out: str) -> DataFrame:
    """``(item, rank, user, score)``: every item's ``n`` best-scoring users."""
    recs = model.recommendForAllItems(n)
    return _flatten(recs, model.getItemCol(), model.getUserCol(), item_out, user_out)


def top_items_to_depth(model: ALSModel, depths: DataFrame, user_out: str, item_out: str) -> DataFrame:
    """``(user, rank, item, score)``: the best-scoring items of each user in ``depths (user, depth)``.

    Each user gets at least ``depth`` items, as far as the model knows so many. Users are scored in groups of like depth, so
    one user who needs a long list does not lengthen the lists of the others.
    """
    user_col, longest = model.getUserCol(), model.itemFactors.count()
    grouped = depths.select(F.col(user_out).alias(user_col), F.ceil(F.log2("depth") / 2).cast("int").alias("power"))
    lists = depths.sparkSession.createDataFrame([], f"{user_out} int, rank int, {item_out} int, score float")
    for (power,) in grouped.select("power").distinct().collect():  # a row for each power of four
        recs = model.recommendForUserSubset(grouped.where(F.col("power") == power), min(4**power, longest))
        lists = lists.unionByName(_flatten(recs, user_col, model.getItemCol(), user_out, item_out))
    return lists


def recommendation_documents(model: ALSModel, n: int, user_out: str, item_out: str) -> DataFrame:
    """``(user, document)``: each user's top ``n`` as one JSON object, encoded once.

    The document holds the user id and an array of ``{rank, item, score}`` objects in rank order.
    """
    recs = model.recommendForAllUsers(n)
    entries = F.transform(
        "recommendations",
        lambda r, i: F.struct(
            (i + 1).alias("rank"), r[model.getItemCol()].alias(item_out), r["rating"].alias("score")
        ),
    )
    doc = F.to_json(F.struct(F.col(model.getUserCol()).alias(user_out), entries.alias("recommendations")))
    return recs.select(F.col(model.getUserCol()).alias(user_out), doc.alias("document"))


def answer_requests(model: ALSModel, requests: DataFrame, user_out: str, item_out: str) -> DataFrame:
    """Answer a table of requests ``(request_id, kind, user, item, n)`` with integer user and item ids.

    ``items_for_user`` gives the user's top ``n`` items, ``users_for_item`` the item's top ``n`` users and
    ``pair_score`` one row with the predicted rating. Unknown or NULL ids, and ``n`` of 0 or NULL for top-N
    kinds, give no rows. Output: ``(request_id, rank, user_out, item_out, score)``.
    """
    user_col, item_col = model.getUserCol(), model.getItemCol()
    reqs = requests.select("request_id", "kind", F.col("user").alias(user_col), F.col("item").alias(item_col), "n")
    parts = []

    # The deepest list asked for per kind: one small aggregate, at most one row per kind.
    subject_known = F.when(F.col("kind") == ITEMS_FOR_USER, F.col(user_col)).otherwise(F.col(item_col)).isNotNull()
    depths = {
        r["kind"]: r["depth"]
        for r in reqs.where(subject_known & (F.col("n") > 0))
        .groupBy("kind")
        .agg(F.max("n").alias("depth"))
        .collect()
    }
    for kind, subject, subset_fn, others in (
        (ITEMS_FOR_USER, user_col, model.recommendForUserSubset, model.itemFactors),
        (USERS_FOR_ITEM, item_col, model.recommendForItemSubset, model.userFactors),
    ):
        # No list is longer than the model knows items or users, whatever a request asks for.
        depth = depths.get(kind) and min(depths[kind], others.count())
        if not depth:
            continue
        wanted = reqs.where((F.col("kind") == kind) & F.col(subject).isNotNull() & (F.col("n") > 0))
        recs = subset_fn(wanted.select(subject).distinct(), int(depth))
        answered = wanted.join(recs, subject).select(
            "request_id", subject, "n", F.posexplode("recommendations").alias("pos", "rec")
        ).where(F.col("pos") < F.col("n"))
        parts.append(
            answered.select(
                "request_id",
                (F.col("pos") + 1).cast("int").alias("rank"),
                F.col(user_col if subject == user_col else f"rec.{user_col}").alias(user_out),
                F.col(item_col if subject == item_col else f"rec.{item_col}").alias(item_out),
                F.col("rec.rating").cast("float").alias("score"),
            )
        )

    pairs = reqs.where((F.col("kind") == PAIR_SCORE) & F.col(user_col).isNotNull() & F.col(item_col).isNotNull())
    scored = model.transform(pairs)
    parts.append(
        scored.select(
            "request_id",
            F.lit(1).cast("int").alias("rank"),
            F.col(user_col).alias(user_out),
            F.col(item_col).alias(item_out),
            F.col(model.getPredictionCol()).cast("float").alias("score"),
        )
    )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
