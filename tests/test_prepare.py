"""Preparation operators on small rows built here, odd values included."""

from __future__ import annotations

from sparkmine.operators import prepare as P


def test_project_renames_and_reorders_quoted_names(spark):
    df = spark.createDataFrame([(1, "a", "x")], "`VIOLATION DATE` int, b string, c string")
    out = P.project(df, {"c": "first", "VIOLATION DATE": "day"})
    assert out.columns == ["first", "day"] and tuple(out.first()) == ("x", 1)


def test_filters(spark):
    df = spark.createDataFrame([("12B",), ("12",), (None,), ("85099B",)], "code string")
    assert [r[0] for r in P.filter_equals(df, "code", "12B").collect()] == ["12B"]
    assert sorted(r[0] for r in P.filter_in(df, "code", ["12B", "85099B", "x"]).collect()) == ["12B", "85099B"]
    assert P.filter_in(df, "code", []).count() == 0
    wanted = spark.createDataFrame([("12",), (None,), ("12",)], "v string")
    assert [r[0] for r in P.filter_in(df, "code", wanted).collect()] == ["12"]


def test_drop_incomplete_keeps_empty_strings(spark):
    df = spark.createDataFrame([("a", ""), ("b", None), (None, "c")], "x string, y string")
    assert [tuple(r) for r in P.drop_incomplete(df).collect()] == [("a", "")]
    assert sorted(r[0] or "" for r in P.drop_incomplete(df, ["x"]).collect()) == ["a", "b"]


def test_cast_int_is_lenient(spark):
    df = spark.createDataFrame([("7.9", " 6", "ten")], "a string, b string, c string")
    assert tuple(P.cast_int(df, ["a", "b", "c"]).first()) == (7, 6, None)


def test_hash_split_keeps_pairs_together_and_is_stable(spark):
    rows = [(u, i) for u in range(40) for i in range(30)] * 2
    df = spark.createDataFrame(rows, "user_id int, item_id int")
    first = P.train_test_split(df, 80, 42, keys=["user_id", "item_id"]).collect()
    again = P.train_test_split(df.repartition(7), 80, 42, keys=["user_id", "item_id"]).collect()
    side = {}
    for r in first:
        assert side.setdefault((r.user_id, r.item_id), r.is_train) == r.is_train
    assert all(side[(r.user_id, r.item_id)] == r.is_train for r in again)
    share = sum(side.values()) / len(side)
    assert 0.7 < share < 0.9
