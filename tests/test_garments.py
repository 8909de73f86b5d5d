"""Clothing recommender: exact ingest and split against SQL, and laws for everything the model learns."""

from __future__ import annotations

import json
import math

import numpy as np
import pytest
from compare import assert_matches, duck, same_rows

from sparkmine.operators import recommend as R
from sparkmine.plans import garments as G
from sparkmine.plans import garments_sql as S

CASES = [
    (G.garment_reviews_complete, S.GARMENT_REVIEWS_COMPLETE),
    (G.garment_ratings_cast_all, S.GARMENT_RATINGS_CAST_ALL),
    (G.garment_rating_rejects, S.GARMENT_RATING_REJECTS),
    (G.garment_ratings_split, S.GARMENT_RATINGS_SPLIT),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches(job(spark, odd), odd, sql)


def test_load_writes_clean_triples(spark, sf001, scratch):
    assert_matches(G.garment_ratings_load(spark, sf001, out=f"{scratch}/t"), sf001, S.GARMENT_RATINGS_LOAD)


def _factors(df):
    users = {r["id"]: np.array(r["features"], dtype=np.float64) for r in df.where("side = 'user'").collect()}
    items = {r["id"]: np.array(r["features"], dtype=np.float64) for r in df.where("side = 'item'").collect()}
    return users, items


@pytest.fixture(scope="module")
def trained(spark, sf001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("als") / "model")
    factors = G.garment_als_factors(spark, sf001, path=path)
    return path, _factors(factors)


def test_factor_rows_are_the_training_users_and_items(spark, sf001, trained):
    _, (users, items) = trained
    train = duck(sf001, f"SELECT DISTINCT user_id, item_id FROM ({S.GARMENT_RATINGS_SPLIT}) s WHERE is_train")
    assert set(users) == {u for u, _ in train}
    assert set(items) == {i for _, i in train}
    assert all(len(v) == 10 and np.isfinite(v).all() for v in [*users.values(), *items.values()])


def test_saved_model_reloads_with_identical_scores(spark, trained):
    from pyspark.ml.recommendation import ALSModel

    path, (users, items) = trained
    again = _factors(R.factor_table(ALSModel.load(path)))
    assert again[0].keys() == users.keys()
    assert all(np.array_equal(again[0][k], users[k]) for k in users)


def test_holdout_rows_and_predictions(spark, sf001):
    preds = G.garment_holdout_predictions(spark, sf001)
    rows = preds.collect()
    ok, why = same_rows([(r[0], r[1], r[2]) for r in rows], duck(sf001, S.GARMENT_SCORABLE_HOLDOUT))
    assert ok, why
    evaluation = G.garment_recommender_eval(spark, sf001).first()
    assert evaluation["scored_rows"] == len(rows)
    expected = math.sqrt(sum((r["rating"] - r["prediction"]) ** 2 for r in rows) / len(rows))
    assert evaluation["rmse"] == pytest.approx(expected, rel=1e-5)


@pytest.fixture(scope="module")
def serving(spark, sf001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("serving") / "model")
    model = G.serving_model(spark, sf001, path=path)
    return model, _factors(R.factor_table(model))


def _brute_top(subject_vec, others, n):
    scored = sorted(((float(np.float32(np.dot(subject_vec, v))), k) for k, v in others.items()), reverse=True)
    return scored[:n]


def test_top_items_equal_brute_force(spark, serving):
    model, (users, items) = serving
    top = R.top_items_for_all_users(model, 10, "user_id", "item_id").collect()
    by_user: dict[int, list] = {}
    for r in top:
        by_user.setdefault(r["user_id"], []).append(r)
    assert by_user.keys() == users.keys()
    for user, recs in list(by_user.items())[:200]:
        recs.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in recs] == list(range(1, min(10, len(items)) + 1))
        scores = [r["score"] for r in recs]
        assert scores == sorted(scores, reverse=True)
        assert len({r["item_id"] for r in recs}) == len(recs)
        best = _brute_top(users[user], items, 10)
        assert scores == pytest.approx([s for s, _ in best], rel=1e-4, abs=1e-4)


def test_top_users_mirror(spark, serving):
    model, (users, items) = serving
    top = R.top_users_for_all_items(model, 10, "item_id", "user_id").collect()
    assert {r["item_id"] for r in top} == items.keys()
    first = {r["item_id"]: r["score"] for r in top if r["rank"] == 1}
    for item, score in list(first.items())[:200]:
        assert score == pytest.approx(_brute_top(items[item], users, 1)[0][0], rel=1e-4, abs=1e-4)


def test_documents_match_top_items(spark, serving):
    model, _ = serving
    docs = {r["user_id"]: json.loads(r["document"]) for r in R.recommendation_documents(model, 10, "user_id", "item_id").collect()}
    top = R.top_items_for_all_users(model, 10, "user_id", "item_id").collect()
    for r in top[:500]:
        entry = docs[r["user_id"]]["recommendations"][r["rank"] - 1]
        assert docs[r["user_id"]]["user_id"] == r["user_id"]
        assert (entry["rank"], entry["item_id"]) == (r["rank"], r["item_id"])
        assert entry["score"] == pytest.approx(r["score"], rel=1e-6)


def test_request_answers_follow_the_model(spark, serving):
    model, (users, items) = serving
    uid, iid = next(iter(users)), next(iter(items))
    # Requests made up for the test: known, unknown, NULL and zero-length cases.
    reqs = spark.createDataFrame(
        [
            (1, "items_for_user", uid, None, 3),
            (2, "items_for_user", uid, None, 0),
            (3, "items_for_user", 999999999, None, 5),
            (4, "users_for_item", None, iid, 2),
            (5, "pair_score", uid, iid, None),
            (6, "pair_score", uid, None, None),
            (7, "items_for_user", uid, None, 3),
            (8, "users_for_item", None, iid, None),
        ],
        "request_id long, kind string, user int, item int, n int",
    )
    got = R.answer_requests(model, reqs, "user_id", "item_id").collect()
    by_req: dict[int, list] = {}
    for r in got:
        by_req.setdefault(r["request_id"], []).append(r)
    assert set(by_req) == {1, 4, 5, 7}
    assert sorted(r["rank"] for r in by_req[1]) == [1, 2, 3]
    assert [r["score"] for r in sorted(by_req[1], key=lambda r: r["rank"])] == pytest.approx(
        [s for s, _ in _brute_top(users[uid], items, 3)], rel=1e-4, abs=1e-4
    )
    assert len(by_req[4]) == 2
    assert by_req[5][0]["score"] == pytest.approx(float(np.dot(users[uid], items[iid])), rel=1e-4, abs=1e-4)


def test_als_beats_the_mean_on_planted_ratings(spark):
    # Ratings made up for the test: a planted rank-2 structure plus nothing else.
    rows = [(u, i, float((1 + u % 3) * (1 + i % 3))) for u in range(60) for i in range(40) if (u * 7 + i) % 3 != 0]
    df = spark.createDataFrame(rows, "user_id int, item_id int, rating double")
    train = df.where("(user_id + 2 * item_id) % 5 != 0")
    test = df.where("(user_id + 2 * item_id) % 5 = 0")
    model = R.fit_als(train, "user_id", "item_id", "rating", rank=4, max_iter=10, reg_param=0.05)
    got = R.rmse(R.predict(model, test), "rating").first()
    mean = sum(r[2] for r in rows) / len(rows)
    spread = math.sqrt(sum((r[2] - mean) ** 2 for r in rows) / len(rows))
    assert got["scored_rows"] > 0 and got["rmse"] < 0.5 * spread


def test_baseline_rmse(spark, sf001):
    got = G.garment_baseline_rmse(spark, sf001).first()
    evaluation = G.garment_recommender_eval(spark, sf001).first()
    assert got["scored_rows"] == evaluation["scored_rows"]
    assert got["model_rmse"] == pytest.approx(evaluation["rmse"], rel=1e-9)
    expected = duck(sf001, f"""
        WITH s AS ({S.GARMENT_RATINGS_SPLIT}), m AS (SELECT avg(rating) AS mu FROM s WHERE is_train)
        SELECT sqrt(avg((rating - (SELECT mu FROM m)) * (rating - (SELECT mu FROM m)))) FROM ({S.GARMENT_SCORABLE_HOLDOUT}) h""")
    assert got["mean_rmse"] == pytest.approx(expected[0][0], rel=1e-9)


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_cold_start(spark, data_root, root_name):
    root = str(data_root / root_name)
    assert_matches(G.garment_cold_start(spark, root), root, S.GARMENT_COLD_START)


def test_request_answers_reuse_a_saved_model(spark, sf001, scratch):
    import os

    path = f"{scratch}/model"
    first = sorted(map(tuple, G.garment_request_answers(spark, sf001, model_path=path).collect()))
    stamp = os.path.getmtime(f"{path}/metadata")
    second = sorted(map(tuple, G.garment_request_answers(spark, sf001, model_path=path).collect()))
    assert first == second and os.path.getmtime(f"{path}/metadata") == stamp


def test_top_list_evaluation_equals_brute_force(spark, sf001, trained):
    got = G.garment_top_list_eval(spark, sf001).first()
    assert (got["users"], got["loved_pairs"], got["popular_hits"]) == duck(sf001, S.GARMENT_POPULAR_LIST_HITS)[0]
    _, (users, items) = trained
    split = duck(sf001, S.GARMENT_RATINGS_SPLIT)
    rated = {(user, item) for user, item, _, is_train in split if is_train}
    loved = {(u, i) for u, i, rating, is_train in split if not is_train and rating == 10 and u in users and i in items}
    hits = 0
    for user, item in loved:
        better = [i for i in items if (user, i) not in rated and users[user] @ items[i] > users[user] @ items[item]]
        hits += len(better) < 10
    assert got["model_hits"] == hits and got["model_recall"] == pytest.approx(hits / len(loved))


def test_top_list_evaluation_with_long_lists_and_without_loved_garments(spark, scratch):
    # Made up for the test: renter 1 has rated 40 garments, renter 2 loves the only one that renter 1 has not.
    rows = [(1, item, 5, True) for item in range(40)] + [(2, 0, 5, True), (3, 99, 9, True), (1, 99, 10, False), (2, 7, 10, False)]
    split = spark.createDataFrame([*rows, (8, 1, 10, False)], "user_id int, item_id int, rating int, is_train boolean")
    got = G.evaluate_top_lists(split, f"{scratch}/some")
    assert got.select("users", "loved_pairs", "popular_hits").first() == (2, 2, 2)
    assert 1 <= got.first()["model_hits"] <= 2  # renter 1 has a single garment left
    none = G.evaluate_top_lists(split.where("is_train"), f"{scratch}/none").first()
    assert tuple(none) == (0, 0, 0, None, 0, None)


def test_evaluation_reads_json_lines(spark, sf001):
    from_json, stored = G.garment_recommender_eval(spark, sf001).first(), G.evaluate(G.garment_ratings(spark, sf001)).first()
    assert from_json["scored_rows"] == stored["scored_rows"] > 0
    assert from_json["rmse"] == pytest.approx(stored["rmse"], rel=1e-3)
