"""Clothing-rental recommender: clean the reviews, split reproducibly, fit ALS, evaluate and serve.

Ratings arrive as text fields of JSON reviews. Ingest keeps only complete reviews (a missing field anywhere
discards the review) and casts ids and ratings leniently; the split is by a hash
of (user, item) so every rating of a pair falls on one side in any engine. The serving model is trained
on every clean triple, the evaluation model on the training side only.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmine.functions.columns import lenient_int
from sparkmine.operators import prepare as P
from sparkmine.operators import ranking as K
from sparkmine.operators import recommend as R
from sparkmine.operators.explore import number_rows
from sparkmine.session import path_exists, work_dir
from sparkmine.sources.sinks import write_json_lines, write_table, write_text_lines
from sparkmine.sources.tables import GARMENT_RATINGS, read_table
from sparkmine.sources.text import scan_json

TOP_N = 10
LOVED = 10
SPLIT_SEED = 42
TRAIN_PERCENT = 80


def garment_ratings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "garment_ratings")


def read_reviews_json(spark: SparkSession, path: str) -> DataFrame:
    """Clothing reviews from JSON lines, reading only the declared fields with no inference pass."""
    return scan_json(spark, path, GARMENT_RATINGS)


def complete_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with a value in every field; an empty string is a value."""
    return P.drop_incomplete(reviews)


def cast_triples(reviews: DataFrame) -> DataFrame:
    """``(user_id, item_id, rating)`` as integers, cast leniently; text that is not a number gives NULL."""
    return P.cast_int(reviews.select("user_id", "item_id", "rating"), ["user_id", "item_id", "rating"])


def clean_triples(reviews: DataFrame) -> DataFrame:
    """Complete reviews cast to triples; rows whose cast failed keep their NULLs."""
    return cast_triples(complete_reviews(reviews))


def split_triples(triples: DataFrame) -> DataFrame:
    """Usable triples with ``is_train``: MD5 of ``42:user:item`` in buckets 0..79 trains."""
    usable = P.drop_incomplete(triples, ["user_id", "item_id", "rating"])
    return P.train_test_split(usable, TRAIN_PERCENT, SPLIT_SEED, keys=["user_id", "item_id"])


def garment_reviews_complete(spark: SparkSession, root: str) -> DataFrame:
    """Only the reviews that have a value in every field, all columns unchanged."""
    return complete_reviews(garment_ratings(spark, root))


def garment_ratings_cast_all(spark: SparkSession, root: str) -> DataFrame:
    """Every review's user, item and rating cast leniently to integers, nothing dropped."""
    return cast_triples(garment_ratings(spark, root))


def garment_ratings_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whole ingest: complete reviews only, lenient integer triples, written as a table and read back."""
    path = out or f"{work_dir(spark, 'garment_ratings_load')}/triples"
    write_table(clean_triples(garment_ratings(spark, root)), path)
    return spark.read.parquet(path)


def garment_rating_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Validation report: reviews that give no training triple, with the first reason that applies."""
    reviews = garment_ratings(spark, root)
    incomplete = F.lit(False)
    for name in reviews.columns:
        incomplete = incomplete | F.col(name).isNull()
    reason = (
        F.when(incomplete, "incomplete")
        .when(lenient_int("user_id").isNull(), "bad_user_id")
        .when(lenient_int("item_id").isNull(), "bad_item_id")
        .when(lenient_int("rating").isNull(), "bad_rating")
    )
    return reviews.select("user_id", "item_id", "rating", reason.alias("reason")).where(F.col("reason").isNotNull())


def garment_ratings_split(spark: SparkSession, root: str) -> DataFrame:
    """Clean triples split into training and held-out parts by a hash of user and item."""
    return split_triples(clean_triples(garment_ratings(spark, root)))


def fit_garment_model(triples: DataFrame, path: str | None = None, blocks: int = R.ALS_BLOCKS) -> ALSModel:
    """ALS with rank 10, 5 iterations, regularisation 0.01 and seed 42; saved when ``path`` is given.

    Every job that fits a model takes ``blocks``, the parts that users and items are each fitted in.
    """
    model = R.fit_als(triples, "user_id", "item_id", "rating", blocks=blocks)
    if path:
        model.write().save(path)
        return ALSModel.load(path)
    return model


def _training(spark: SparkSession, root: str) -> DataFrame:
    return garment_ratings_split(spark, root).where("is_train").drop("is_train")


def _held_out(spark: SparkSession, root: str) -> DataFrame:
    return garment_ratings_split(spark, root).where(~F.col("is_train")).drop("is_train")


def garment_als_factors(spark: SparkSession, root: str, path: str | None = None, blocks: int = R.ALS_BLOCKS) -> DataFrame:
    """Fit on the training part, save the model, and export its user and item factors."""
    model = fit_garment_model(_training(spark, root), path or f"{work_dir(spark, 'garment_als')}/model", blocks)
    return R.factor_table(model)


def garment_holdout_predictions(spark: SparkSession, root: str, blocks: int = R.ALS_BLOCKS) -> DataFrame:
    """Predicted beside true rating for held-out rows whose user and item were both seen in training."""
    model = fit_garment_model(_training(spark, root), blocks=blocks)
    return R.predict(model, _held_out(spark, root)).select(
        "user_id", "item_id", "rating", F.col("prediction").cast("float").alias("prediction")
    )


def evaluate(reviews: DataFrame, blocks: int = R.ALS_BLOCKS) -> DataFrame:
    """Clean, split, fit on the training part and report held-out RMSE over the rows the model can score."""
    split = split_triples(clean_triples(reviews))
    model = fit_garment_model(split.where("is_train").drop("is_train"), blocks=blocks)
    scored = R.predict(model, split.where(~F.col("is_train")).drop("is_train"))
    return R.rmse(scored, "rating")


def evaluate_json(spark: SparkSession, path: str, blocks: int = R.ALS_BLOCKS) -> DataFrame:
    """Whole evaluation job over reviews kept as JSON lines at ``path``."""
    return evaluate(read_reviews_json(spark, path), blocks)


def garment_recommender_eval(spark: SparkSession, root: str, blocks: int = R.ALS_BLOCKS) -> DataFrame:
    """Whole evaluation job over the reviews as JSON lines, the form in which they arrive."""
    path = f"{work_dir(spark, 'garment_recommender_eval')}/reviews"
    return evaluate_json(spark, write_json_lines(garment_ratings(spark, root), path), blocks)


def serving_model(spark: SparkSession, root: str, path: str | None = None, blocks: int = R.ALS_BLOCKS) -> ALSModel:
    """The serving model: trained on every clean triple (both split sides), saved under ``path``."""
    triples = garment_ratings_split(spark, root).drop("is_train")
    return fit_garment_model(triples, path or f"{work_dir(spark, 'garment_serving')}/model", blocks)


def garment_top_items_per_user(spark: SparkSession, root: str, blocks: int = R.ALS_BLOCKS) -> DataFrame:
    """Top ten garments for every renter, by predicted score."""
    return R.top_items_for_all_users(serving_model(spark, root, blocks=blocks), TOP_N, "user_id", "item_id")


def garment_top_users_per_item(spark: SparkSession, root: str, blocks: int = R.ALS_BLOCKS) -> DataFrame:
    """Top ten renters for every garment, by predicted score."""
    return R.top_users_for_all_items(serving_model(spark, root, blocks=blocks), TOP_N, "item_id", "user_id")


def garment_recommendations_json(spark: SparkSession, root: str, out: str | None = None, blocks: int = R.ALS_BLOCKS) -> DataFrame:
    """Each renter's top ten as one JSON document, written as JSON lines for a serving store."""
    docs = R.recommendation_documents(serving_model(spark, root, blocks=blocks), TOP_N, "user_id", "item_id")
    path = out or f"{work_dir(spark, 'garment_documents')}/documents"
    write_text_lines(docs, "document", path)
    document = F.col("value")
    return spark.read.text(path).select(F.from_json(document, "user_id int")["user_id"].alias("user_id"), document.alias("document"))


def garment_requests(spark: SparkSession, root: str) -> DataFrame:
    """Garment requests with user and item references cast leniently to integer ids."""
    return read_table(spark, root, "rec_requests").where(F.col("source") == "garment").select(
        "request_id", "kind", lenient_int("user_ref").alias("user"), lenient_int("item_ref").alias("item"), "n"
    )


def garment_request_answers(spark: SparkSession, root: str, model_path: str | None = None, blocks: int = R.ALS_BLOCKS) -> DataFrame:
    """Whole serving job: fit once (or reuse the model saved at ``model_path``), then answer every
    garment request from that one model."""
    # The item factors are saved last, so their success mark stands for the whole model.
    if model_path and path_exists(spark, f"{model_path}/itemFactors/_SUCCESS"):
        model = ALSModel.load(model_path)
    elif model_path and path_exists(spark, model_path):
        # A save broke off there. The caller's folder is not ours to clear: fit and answer without it.
        model = serving_model(spark, root, blocks=blocks)
    else:
        model = serving_model(spark, root, model_path, blocks)
    return R.answer_requests(model, garment_requests(spark, root), "user_id", "item_id")


def garment_baseline_rmse(spark: SparkSession, root: str, blocks: int = R.ALS_BLOCKS) -> DataFrame:
    """Held-out RMSE of the recommender beside that of always predicting the training mean.

    Both are measured over the same rows (held-out ratings whose user and item the model knows), so the
    pair says how much the learned factors add over the simplest predictor.
    """
    split = garment_ratings_split(spark, root)
    train = split.where("is_train").drop("is_train")
    model = fit_garment_model(train, blocks=blocks)
    mean = train.agg(F.avg(F.col("rating").cast("double"))).first()[0]
    scored = R.predict(model, split.where(~F.col("is_train")).drop("is_train"))
    model_err = F.col("rating").cast("double") - F.col("prediction").cast("double")
    mean_err = F.col("rating").cast("double") - F.lit(mean)
    return scored.agg(
        F.sqrt(F.avg(model_err * model_err)).alias("model_rmse"),
        F.sqrt(F.avg(mean_err * mean_err)).alias("mean_rmse"),
        F.count(F.lit(1)).alias("scored_rows"),
    )


def garment_cold_start(spark: SparkSession, root: str) -> DataFrame:
    """Per held-out rating value: held-out rows, and how many the model cannot score because their user
    or item never occurs in training (the rows the RMSE leaves out).

    The known users and items are semi-joined from the training side; no model is needed.
    """
    split = garment_ratings_split(spark, root)
    train = split.where("is_train")
    held = split.where(~F.col("is_train"))
    users = train.select(F.col("user_id").alias("u")).distinct().withColumn("user_known", F.lit(True))
    items = train.select(F.col("item_id").alias("i")).distinct().withColumn("item_known", F.lit(True))
    flagged = (
        held.join(users, held.user_id == users.u, "left")
        .join(items, held.item_id == items.i, "left")
        .select("rating", (F.col("user_known").isNull() | F.col("item_known").isNull()).alias("cold"))
    )
    return flagged.groupBy("rating").agg(
        F.count(F.lit(1)).alias("held_out"), F.count(F.when(F.col("cold"), 1)).alias("cold_start")
    )


def loved_in_top_lists(pairs: DataFrame, places: DataFrame, n: int) -> DataFrame:
    """The loved ``pairs`` among the first ``n`` items of their user that the user has not rated yet.

    ``places`` ranks the items, either for all users or for each. A user has an item once at most, so the rows of a user are
    no more than there are items.
    """
    keys = [name for name in ("user_id", "item_id") if name in places.columns]
    before = Window.partitionBy("user_id").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    placed = pairs.join(places.select(*keys, "rank"), keys).withColumn("rated_before", F.count_if(~F.col("loved")).over(before))
    return placed.where(F.col("loved") & (F.col("rank") - F.col("rated_before") <= n))


def loved_pairs_of(split: DataFrame) -> DataFrame:
    """``user_id, item_id`` of held-out garments with the best rating whose renter and garment both have training ratings."""
    train = split.where("is_train")
    return (
        split.where(~F.col("is_train") & (F.col("rating") == LOVED)).select("user_id", "item_id").distinct()
        .join(train.select("user_id").distinct(), "user_id", "left_semi")
        .join(train.select("item_id").distinct(), "item_id", "left_semi")
    )


def evaluate_top_lists(split: DataFrame, path: str, n: int = TOP_N, blocks: int = R.ALS_BLOCKS) -> DataFrame:
    """One row: how many held-out garments with the best rating are in their renter's top ``n``.

    The lists hold garments that the renter has not rated in the training part: those with the highest predicted scores, or
    those with the most ratings. Renters and garments without training ratings are left out. The pairs that matter are
    stored at ``path``.
    """
    spark = split.sparkSession
    train = split.where("is_train")
    rated = train.select("user_id", "item_id").distinct()
    loved = loved_pairs_of(split)
    pairs = rated.join(loved.select("user_id").distinct(), "user_id", "left_semi").withColumn("loved", F.lit(False))
    pairs = spark.read.parquet(write_table(pairs.unionByName(loved.withColumn("loved", F.lit(True))), path))
    found = pairs.where("loved").select("user_id", F.lit("loved").alias("list"))
    if not pairs.isEmpty():
        depths = pairs.groupBy("user_id").agg((F.count_if(~F.col("loved")) + n).alias("depth"))
        ratings = train.groupBy("item_id").agg(F.count("*").alias("ratings"))
        places = {
            "model": R.top_items_to_depth(fit_garment_model(train.drop("is_train"), blocks=blocks), depths, "user_id", "item_id"),
            "popular": number_rows(ratings, [F.col("ratings").desc(), F.col("item_id")], kind="bigint"),
        }
        for name, ranked in places.items():
            found = found.unionByName(loved_in_top_lists(pairs, ranked, n).select("user_id", F.lit(name).alias("list")))
    loved_pairs, model_hits, popular_hits = (F.count_if(F.col("list") == name) for name in ("loved", "model", "popular"))
    return found.agg(
        F.count_distinct("user_id").alias("users"),
        loved_pairs.alias("loved_pairs"),
        model_hits.alias("model_hits"),
        F.try_divide(model_hits, loved_pairs).alias("model_recall"),
        popular_hits.alias("popular_hits"),
        F.try_divide(popular_hits, loved_pairs).alias("popular_recall"),
    )


def garment_top_list_eval(spark: SparkSession, root: str, blocks: int = R.ALS_BLOCKS) -> DataFrame:
    """How often a renter's top ten holds a garment they loved, by the model and by mere popularity."""
    return evaluate_top_lists(garment_ratings_split(spark, root), f"{work_dir(spark, 'garment_top_lists')}/pairs", blocks=blocks)


def evaluate_ranking(split: DataFrame, path: str, n: int = TOP_N, blocks: int = R.ALS_BLOCKS) -> DataFrame:
    """One row: how a recommender trained on pairs ranks held-out loved garments, beside ranking by number of ratings.

    The model and every renter's top ``n`` garments, without those rated in training, are stored under ``path``.
    """
    spark = split.sparkSession
    names = {"user_id": "user", "item_id": "item"}
    split = spark.read.parquet(write_table(split, f"{path}/split"))
    train = split.where("is_train")
    loved = spark.read.parquet(write_table(loved_pairs_of(split).withColumnsRenamed(names), f"{path}/loved"))
    result = "loved_pairs bigint, model_auc double, popular_auc double, model_hits bigint, popular_hits bigint"
    if train.isEmpty():
        return spark.createDataFrame([(0, None, None, 0, 0)], result)
    rated = train.withColumnsRenamed(names).groupBy("user", "item").agg(F.max(F.col("rating") == LOVED).alias("loved"))
    model = K.fit_ranking(rated.withColumn("loved", F.coalesce("loved", F.lit(False))), f"{path}/model", blocks)
    # Popularity is a model too: every user has the number 1, every item its number of ratings.
    counts = train.groupBy(F.col("item_id").alias("id")).agg(F.array(F.count("*").cast("double")).alias("features"))
    popular = model[0].select("id", F.array(F.lit(1.0)).alias("features")), counts
    seen = rated.select("user", "item")
    found = loved.select(F.lit("loved").alias("what"), F.lit(1.0).alias("value"))
    for name, (users, items) in (("model", model), ("popular", popular)):
        lists = spark.read.parquet(write_table(K.top_unseen_items(users, items, seen, n, f"{path}/{name}-rounds"), f"{path}/{name}-top"))
        hits = lists.join(loved, ["user", "item"], "left_semi").select(F.lit(f"{name}_hits").alias("what"), F.lit(1.0).alias("value"))
        shares = K.share_ranked_below(loved, seen, users, items).select(F.lit(f"{name}_auc").alias("what"), F.col("auc").alias("value"))
        found = found.unionByName(hits).unionByName(shares)

    def of(name: str):
        return F.when(F.col("what") == name, F.col("value"))

    return found.agg(
        F.count(of("loved")).alias("loved_pairs"), F.avg(of("model_auc")).alias("model_auc"), F.avg(of("popular_auc")).alias("popular_auc"),
        F.count(of("model_hits")).alias("model_hits"), F.count(of("popular_hits")).alias("popular_hits"),
    )


def garment_ranking_eval(spark: SparkSession, root: str, blocks: int = R.ALS_BLOCKS) -> DataFrame:
    """Whole ranking job: learn to put garments that a renter loves ahead of others, and compare with plain popularity."""
    return evaluate_ranking(garment_ratings_split(spark, root), work_dir(spark, "garment_ranking"), blocks=blocks)
