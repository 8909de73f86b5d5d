"""Market-basket jobs against their reference SQL, plus small hand-checked cases."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from compare import assert_matches

from sparkmine.operators import baskets as B
from sparkmine.plans import market_basket as M
from sparkmine.plans import market_basket_sql as S

CASES = [
    (M.invoice_baskets, S.INVOICE_BASKETS),
    (M.stock_code_descriptions, S.STOCK_CODE_DESCRIPTIONS),
    (M.frequent_itemsets, S.FREQUENT_ITEMSETS),
    (M.association_rules, S.ASSOCIATION_RULES),
    (M.basket_completion, S.BASKET_COMPLETION),
    (M.probe_basket_suggestions, S.PROBE_BASKET_SUGGESTIONS),
    (M.probe_suggestion_text, S.PROBE_SUGGESTION_TEXT),
    (M.bought_together, S.BOUGHT_TOGETHER),
    (M.predicted_item_descriptions, S.PREDICTED_ITEM_DESCRIPTIONS),
    (M.support_threshold_sweep, S.SUPPORT_THRESHOLD_SWEEP),
    (M.probe_code_lines, S.PROBE_CODE_LINES),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES[:6], ids=[c[0].__name__ for c in CASES[:6]])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches(job(spark, odd), odd, sql)


def _model(spark, scratch, support=0.4, confidence=0.6):
    rows = [("1", ["A", "B", "C"]), ("2", ["A", "B"]), ("3", ["A", "C"]), ("4", ["A"]), ("5", ["B", "D"])]
    baskets = spark.createDataFrame(rows, "id string, items array<string>")
    return B.RuleModel.fit(spark, baskets, "items", support, confidence, f"{scratch}/model")


def test_small_itemsets_and_rules(spark, scratch):
    model = _model(spark, scratch)
    itemsets = {tuple(r["items"]): r["freq"] for r in model.itemsets.collect()}
    assert itemsets == {("A",): 4, ("B",): 3, ("C",): 2, ("A", "B"): 2, ("A", "C"): 2}
    rules = {(tuple(r["antecedent"]), r["consequent"]): (r["confidence"], r["lift"]) for r in model.rules.collect()}
    assert rules.keys() == {(("B",), "A"), (("C",), "A")}
    assert rules[(("B",), "A")] == pytest.approx((2 / 3, 5 / 6))
    assert rules[(("C",), "A")] == pytest.approx((1.0, 1.25))


def test_small_completion_handles_null_empty_and_unknown(spark, scratch):
    model = _model(spark, scratch)
    probes = spark.createDataFrame(
        [("p1", ["B"]), ("p2", ["B", "C", "C"]), ("p3", ["A", "B"]), ("p4", ["Z"]), ("p5", None), ("p6", [])],
        "id string, items array<string>",
    )
    got = {r["id"]: r["prediction"] for r in model.suggest(probes, "id", "items").collect()}
    assert got == {"p1": ["A"], "p2": ["A"], "p3": [], "p4": [], "p5": [], "p6": []}


def test_two_item_antecedents_need_the_whole_antecedent(spark, scratch):
    rules = spark.createDataFrame(
        [(["A", "B"], "C", 1.0, 1.0, 0.1, 1), (["D"], "E", 1.0, 1.0, 0.1, 1)],
        "antecedent array<string>, consequent string, confidence double, lift double, support double, freq bigint",
    )
    baskets = spark.createDataFrame(
        [("x", ["A"]), ("y", ["A", "B"]), ("z", ["B", "D", "A"]), ("w", ["D", "E"])], "id string, items array<string>"
    )
    got = {r["id"]: r["prediction"] for r in B.complete_baskets(rules, baskets, "id", "items").collect()}
    assert got == {"x": [], "y": ["C"], "z": ["C", "E"], "w": []}


def test_sweep_refuses_a_model_mined_too_high(spark, scratch):
    with pytest.raises(ValueError):
        B.threshold_sweep(_model(spark, scratch), (0.5, 0.1))


def test_bought_together_reuses_a_stored_model(spark, sf001, scratch):
    import os

    path = f"{scratch}/rules"
    first = sorted(map(tuple, M.bought_together(spark, sf001, model_path=path).collect()), key=repr)
    stamp = os.path.getmtime(f"{path}/meta")
    second = sorted(map(tuple, M.bought_together(spark, sf001, model_path=path).collect()), key=repr)
    assert first == second and os.path.getmtime(f"{path}/meta") == stamp


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_rule_coverage(spark, data_root, root_name):
    root = str(data_root / root_name)
    assert_matches(M.rule_coverage(spark, root), root, S.RULE_COVERAGE)


def test_completion_with_a_hot_item_matches_brute_force(spark):
    # Baskets made up for the test: item "H" sits in a third of them; rules use it alone and in pairs.
    baskets = [(f"b{i}", sorted({"H"} if i % 3 == 0 else set()) + [f"x{i % 7}", f"y{i % 5}"]) for i in range(300)]
    rules = [(["H"], "z"), (["H", "x1"], "w"), (["x2"], "H"), (["y3", "H"], "x2"), (["q"], "r")]
    bdf = spark.createDataFrame(baskets, "id string, items array<string>")
    rdf = spark.createDataFrame(
        [(a, c, 1.0, 1.0, 0.1, 1) for a, c in rules],
        "antecedent array<string>, consequent string, confidence double, lift double, support double, freq bigint",
    )
    got = {r["id"]: r["prediction"] for r in B.complete_baskets(rdf, bdf, "id", "items").collect()}
    for basket_id, items in baskets:
        held = set(items)
        expected = sorted({c for a, c in rules if set(a) <= held and c not in held})
        assert got[basket_id] == expected


def test_rule_backtest_matches_sql(spark, sf001):
    assert_matches(M.rule_backtest(spark, sf001), sf001, S.RULE_BACKTEST)


def test_itemsets_do_not_depend_on_the_item_groups(spark, sf001):
    few, many = (set(map(str, M.frequent_itemsets(spark, sf001, groups=groups).collect())) for groups in (2, 32))
    assert few == many and few


def _made_up_baskets(count):
    """Baskets made up for the test: a few codes are common, and some come together more often than by chance."""
    rng = random.Random(5)
    return [(i, sorted({*rng.choices("aabbcdefgh", k=rng.randint(0, 6)), *rng.choice([(), ("x", "y", "z")])})) for i in range(count)]


def test_itemsets_of_many_small_groups_equal_counting_every_subset(spark):
    baskets = _made_up_baskets(400)
    table = spark.createDataFrame([*baskets, (-1, None)], "id int, items array<string>")
    counts = Counter(s for _, items in baskets for size in range(1, 10) for s in combinations(items, size))
    expected = {items: n for items, n in counts.items() if n >= 60}
    found = B.mine_itemsets(table, "items", 0.15, num_partitions=5, least_in_group=50).collect()
    assert {tuple(r["items"]): r["freq"] for r in found} == expected and len(found) == len(expected)
    assert ("x", "y", "z") in expected


def test_coverage_takes_the_highest_level_of_each_basket(spark, monkeypatch):
    monkeypatch.setattr(B, "LEAST_IN_GROUP", 40)
    baskets = _made_up_baskets(200)
    rules = [(["a"], "x", 0.1), (["a", "b"], "x", 0.5), (["c"], "d", 0.5), (["x", "y"], "a", 0.1), (["missing"], "a", 0.5)]
    found = B.fired_rules(
        spark.createDataFrame(rules, "antecedent array<string>, consequent string, level double"),
        spark.createDataFrame(baskets, "id int, items array<string>"), "id", "items",
    ).collect()
    expected = {}
    for basket, items in baskets:
        for antecedent, consequent, level in rules:
            if set(antecedent) <= set(items) and consequent not in items:
                expected[basket, consequent] = max(level, expected.get((basket, consequent), 0))
    assert {(r["id"], code): r["level"] for r in found for code in r["consequents"]} == expected
    assert sum(len(r["consequents"]) for r in found) == len(expected)


def test_completion_does_not_depend_on_the_basket_groups(spark, monkeypatch):
    monkeypatch.setattr(B, "LEAST_IN_GROUP", 30)
    baskets = _made_up_baskets(150)
    rules = [(["a"], "x"), (["a", "b"], "c"), (["x", "y"], "a")]
    found = B.complete_baskets(
        spark.createDataFrame(rules, "antecedent array<string>, consequent string"),
        spark.createDataFrame(baskets, "id int, items array<string>"), "id", "items",
    ).collect()
    assert {r["id"]: r["prediction"] for r in found} == {
        basket: sorted({code for left, code in rules if set(left) <= set(items) and code not in items}) for basket, items in baskets
    }


def test_baskets_that_no_rule_completes_get_no_suggestions(spark):
    rules = spark.createDataFrame([(["a"], "b")], "antecedent array<string>, consequent string")
    baskets = spark.createDataFrame([("full", ["a", "b"]), ("other", ["c"])], "id string, items array<string>")
    found = B.complete_baskets(rules, baskets, "id", "items").collect()
    assert {r["id"]: r["prediction"] for r in found} == {"full": [], "other": []}
