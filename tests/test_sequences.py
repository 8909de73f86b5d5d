"""Ordered purchase patterns against a search that tries every pattern."""

from __future__ import annotations

import random

from sparkmine.operators.sequences import frequent_sequences, next_items
from sparkmine.plans.customers import customer_next_purchases


def follows(visits: dict, pattern: tuple) -> bool:
    """Whether some choice of strictly later visits holds the items of ``pattern``."""
    ends = {None}
    for item in pattern:
        ends = {t for t, items in visits.items() if item in items and any(e is None or t > e for e in ends)}
    return bool(ends)


def plain_patterns(rows: list[tuple], least: int) -> dict:
    customers: dict = {}
    for customer, item, time in rows:
        customers.setdefault(customer, {}).setdefault(time, set()).add(item)
    items, found, level = sorted({r[1] for r in rows}), {}, [()]
    while level:
        tried = {(*p, i): sum(follows(v, (*p, i)) for v in customers.values()) for p in level for i in items}
        level = [p for p, n in tried.items() if n >= least]
        found |= {p: tried[p] for p in level}
    return found


def test_patterns_equal_brute_force(spark, scratch):
    """Made-up purchases of 35 customers; a fifth of them is exactly seven."""
    rng = random.Random(8)
    rows = [(c, rng.choice("aabcdeF"), rng.randint(1, 8)) for c in range(35) for _ in range(rng.randint(1, 14))]
    expected = plain_patterns(rows, 7)
    table = spark.createDataFrame(rows + rows[:20], "customer int, item string, time int")
    patterns = frequent_sequences(table, 0.2, f"{scratch}/run")
    assert {tuple(r["pattern"]): r["customers"] for r in patterns.collect()} == expected
    assert max(map(len, expected)) >= 3 and ("a", "a") in expected
    for r in next_items(patterns).collect():
        whole = (*r["bought"], r["next_item"])
        assert r["customers"] == expected[whole] and r["confidence"] == expected[whole] / expected[whole[:-1]]
    assert next_items(patterns).count() == sum(len(p) > 1 for p in expected)


def test_patterns_of_many_small_groups_equal_brute_force(spark, scratch):
    """Made-up purchases of 60 customers in groups of about twelve."""
    rng = random.Random(4)
    rows = [(c, rng.choice("aabcdE"), rng.randint(1, 9)) for c in range(60) for _ in range(rng.randint(1, 12))]
    table = spark.createDataFrame(rows, "customer int, item string, time int")
    found = frequent_sequences(table, 0.25, f"{scratch}/run", least_in_group=12).collect()
    assert {tuple(r["pattern"]): r["customers"] for r in found} == plain_patterns(rows, 15)


def test_no_purchases(spark, scratch):
    assert frequent_sequences(spark.createDataFrame([], "customer int, item string, time int"), 0.2, f"{scratch}/run").count() == 0


def test_job_leaves_out_cancellations_and_unknown_customers(spark, odd):
    for r in customer_next_purchases(spark, odd).collect():
        assert r["bought"] and r["next_code"] and 0 < r["confidence"] <= 1
