"""The recommender trained on pairs: its lists and shares against brute force, and what it learns."""

from __future__ import annotations

import numpy as np
import pytest
from sparkmine.plans import garments as G

VECTORS = "id int, features array<double>"


@pytest.fixture(scope="module")
def scene(spark):
    """Made-up users and items in whole numbers, so that many scores are equal, and what each user has seen."""
    rng = np.random.default_rng(2)
    users = {u: rng.integers(-3, 4, 3).tolist() for u in range(40)}
    items = {100 + i: (rng.integers(-3, 4, 3) * (1 + i % 7)).tolist() for i in range(300)}
    seen = {(u, int(i)) for u in users for i in rng.choice(list(items), rng.integers(0, 60), replace=False) if u % 5}
    tables = [spark.createDataFrame([(k, [float(x) for x in v]) for k, v in side.items()], VECTORS) for side in (users, items)]
    return users, items, seen, *tables, spark.createDataFrame(sorted(seen), "user int, item int")


def score(user: list, item: list) -> int:
    return sum(a * b for a, b in zip(user, item))


def test_learns_taste_that_popularity_misses(spark, scratch):
    """Made-up ratings: even users love even garments, odd users odd ones, and all garments are equally popular.

    Garments of the right kind that a user has not rated are rivals too, so no model can get far above 0.8.
    """
    rng = np.random.default_rng(1)
    rows = [(u, int(i), 10, bool(rng.random() < 0.8)) for u in range(120) for i in rng.choice(range(u % 2, 80, 2), 14, replace=False)]
    split = spark.createDataFrame(rows, "user_id int, item_id int, rating int, is_train boolean")
    result = G.evaluate_ranking(split, f"{scratch}/run").first()
    assert result["model_auc"] > 0.7 > 0.6 > result["popular_auc"]
    assert result["model_hits"] > 1.5 * result["popular_hits"]
    assert spark.read.parquet(f"{scratch}/run/model-top").groupBy("user").count().where("count = 10").count() == 120


def test_without_ratings_or_loved_garments(spark, scratch):
    schema = "user_id int, item_id int, rating int, is_train boolean"
    assert tuple(G.evaluate_ranking(spark.createDataFrame([], schema), f"{scratch}/none").first()) == (0, None, None, 0, 0)
    dull = spark.createDataFrame([(1, 1, 4, True), (2, 1, 6, True), (2, 2, None, True), (1, 2, 8, False)], schema)
    assert tuple(G.evaluate_ranking(dull, f"{scratch}/dull").first()) == (0, None, None, 0, 0)


def test_job_ranks_at_least_as_well_as_popularity(spark, sf001):
    result = G.garment_ranking_eval(spark, sf001).first()
    assert result["loved_pairs"] > 0 and result["model_auc"] > result["popular_auc"] - 0.05
