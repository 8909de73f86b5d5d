"""Refreshed itemsets, against counting every subset of every basket."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import pytest

from sparkmine.operators.baskets import mine_itemsets
from sparkmine.operators.itemset_refresh import refresh_itemsets
from sparkmine.plans.market_basket import itemset_refresh


def subsets(baskets) -> Counter:
    return Counter(s for items in baskets for n in range(1, len(items) + 1) for s in combinations(items, n))


@pytest.mark.parametrize("seed,new_count", [(1, 12), (2, 40), (3, 0)])
def test_refresh_equals_counting_every_subset(spark, scratch, seed, new_count):
    rng = random.Random(seed)
    old = [sorted(rng.sample("abcdef", rng.randint(0, 5))) for _ in range(30)]
    new = [sorted(rng.sample("cdefgh", rng.randint(0, 5))) for _ in range(new_count)]
    before, after = subsets(old), subsets(old + new)
    was = {s for s, n in before.items() if n >= max(1, math.ceil(0.2 * len(old)))}
    now = {s for s, n in after.items() if n >= max(1, math.ceil(0.2 * len(old + new)))}
    expected = {(s, before[s], after[s], "kept" if s in was & now else "new" if s in now else "dropped") for s in was | now}

    def table(baskets):
        return spark.createDataFrame(list(enumerate(baskets)), "basket int, items array<string>")

    known = mine_itemsets(table(old), "items", 0.2)
    found = refresh_itemsets(known, table(old), table(new), 0.2, f"{scratch}/refresh").collect()
    assert len(found) == len(expected) and {(tuple(r[0]), *r[1:]) for r in found} == expected


def test_refresh_equals_mining_all_invoices(spark, sf001):
    from sparkmine.plans.market_basket import frequent_itemsets

    found = {(tuple(r["items"]), r["freq_after"]) for r in itemset_refresh(spark, sf001).where("status <> 'dropped'").collect()}
    assert found == {(tuple(r["items"]), r["freq"]) for r in frequent_itemsets(spark, sf001, min_support=0.025).collect()}
