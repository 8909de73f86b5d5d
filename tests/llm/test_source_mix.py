from __future__ import annotations

import numpy as np
import pytest

from sparkmine.llm.source_mix import mix_sources, mixed_documents, pivotal_round, source_targets


def expected_targets(sizes: dict, weights=(1, 2, 3), most=3.0) -> dict:
    """Share by weight, fix the sources above their limit, share what is left among the others, and so on."""
    order = sorted((s for s in sizes if s is not None)) + ([None] if None in sizes else [])
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, fixed = sum(sizes.values()), {}
    while True:
        free = [s for s in order if s not in fixed]
        level = (total - sum(fixed.values())) / sum(weight[s] for s in free) if free else 0
        above = [s for s in free if level * weight[s] > most * sizes[s]]
        if not above:
            return fixed | {s: level * weight[s] for s in free}
        fixed |= {s: most * sizes[s] for s in above}


@pytest.mark.parametrize(
    "sizes",
    [
        {"a": 10, "b": 10, "c": 10},
        {"a": 1000, "b": 1, "c": 10, "d": 40, None: 7},
        {"é": 5, "z": 900, "Z": 3, None: 0},
        {"only": 12},
    ],
)
def test_targets_share_all_words_and_respect_limits(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, size bigint")
    got = {r["source"]: r["target"] for r in source_targets(table).collect()}
    assert got == pytest.approx(expected_targets(sizes))
    assert sum(got.values()) == pytest.approx(sum(sizes.values()))


def test_pivotal_rounding_keeps_expected_words_up_to_one_document():
    rng = np.random.default_rng(3)
    sizes = rng.integers(1, 500, 3000)
    shares = rng.random(3000)
    shares[:5] = [0, 1, 0, 1, 0.5]
    taken, held, share = pivotal_round(sizes, shares, rng)
    assert set(np.unique(taken)) <= {0, 1}
    rest = share * sizes[held] if held >= 0 else 0
    assert (taken * sizes).sum() + rest == pytest.approx((shares * sizes).sum(), abs=0.1)


def test_rounding_is_unbiased():
    hits = np.zeros(4)
    for seed in range(4000):
        taken, held, share = pivotal_round(np.array([10, 30, 5, 100]), np.array([0.2, 0.5, 0.9, 0.4]), np.random.default_rng(seed))
        hits += taken
        if held >= 0:
            hits[held] += share
    assert hits / 4000 == pytest.approx([0.2, 0.5, 0.9, 0.4], abs=0.03)


def test_sources_reach_targets_over_many_buckets(documents):
    rows = [(i, "w " * (i % 90 + 1), "en", f"s{min(i % 7, 2)}") for i in range(900)]
    mixed = mix_sources(documents(rows), bucket_rows=16).toPandas()
    assert len(mixed) == 900
    for _, group in mixed.groupby("source_size"):
        assert (group["size"] * group["copies"]).sum() == pytest.approx(group["target"].iloc[0], abs=91)
    assert mixed["copies"].between(0, 3).all()
    again = mix_sources(documents(rows).repartition(5), bucket_rows=16).toPandas()
    key = ["doc_id", "copies"]
    assert sorted(map(tuple, mixed[key].values)) == sorted(map(tuple, again[key].values))


def test_odd_rows(documents):
    rows = [(1, None), (2, ""), (3, " \n "), (None, "a b c"), (4, "a b", None, None), (4, "a b", None, None), (5, "x " * 50_000)]
    mixed = mix_sources(documents(rows, extra=True)).toPandas()
    assert len(mixed) == len(rows)
    assert (mixed.loc[mixed["size"] == 0, "copies"] == 0).all()
    table = documents(rows, extra=True)
    assert mixed_documents(table).columns == [*table.columns, "copy_no"]
    assert mix_sources(documents([])).count() == 0
    assert mixed_documents(documents([])).count() == 0


def test_documents_without_an_id_are_mixed_like_others(documents):
    large = 2**60 + 1  # ids that a float cannot hold
    rows = [(None if i % 2 else large + i, f"w{i} " * (i % 20 + 1), "en", f"s{i % 3}") for i in range(300)]
    table = documents(rows, extra=True)
    plan = mix_sources(table, bucket_rows=16).toPandas()
    mixed = mixed_documents(table, bucket_rows=16).collect()
    assert len(mixed) == plan["copies"].sum() and any(r["doc_id"] is None for r in mixed)
    words = {source: sum(len(r["text"].split()) for r in mixed if r["source"] == source) for source in ("s0", "s1", "s2")}
    assert sorted(words.values()) == pytest.approx(sorted(set(plan["target"])), abs=21)
