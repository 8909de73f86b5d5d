from __future__ import annotations

import math
import random

import numpy as np

from sparkmine.llm import jobs
from sparkmine.llm.vector_codes import choose_pivots, compress_vectors, distances, nearest_entries

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def plain_codes(rows: list, entries: int = 256, rounds: int = 4, parts: int = 4):
    """Codes, errors and codebooks by comparing every part with every entry."""
    kept = [(i, v) for i, v, *_ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    whole = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v in kept}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[list(cut[i][p]) for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), n) for n, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members: dict[int, list] = {}
            for v in cut.values():
                members.setdefault(nearest(v[p], book)[1], []).append(v[p])
            for n, group in members.items():
                book[n] = [sum(xs) // len(group) for xs in zip(*group)]
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: ([n for _, n in f], sum(d for d, _ in f)) for i, f in found.items()}, books


def made_up(count: int, size: int, seed: int = 3) -> list:
    rng = random.Random(seed)
    return [(7 * i + 3, [rng.gauss(0, 0.2) for _ in range(size)], rng.choice((0, 1, None))) for i in range(count)]


def test_codes_equal_brute_force(spark):
    rows = made_up(300, 8)
    rows += [(5000 + i, rows[0][1], 1) for i in range(40)]  # copies
    rows += [(1, None, 1), (2, [0.1] * 7 + [None], 1), (4, [float("nan")] * 8, 0), (5, [float("inf")] + [0.0] * 7, 0)]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' as codes", "'y' as numbers").repartition(5)
    for entries in (16, 256):
        result = compress_vectors(table, entries=entries, pivots=3)
        expected, books = plain_codes(rows, entries)
        assert {r["vec_id"]: (r["codes"], r["error"]) for r in result.vectors.collect()} == expected
        assert result.codebooks.tolist() == books


def test_bounds_save_distances_and_keep_ties():
    rng = np.random.default_rng(5)
    entries = rng.integers(-300, 300, (256, 4))
    entries[200:] = entries[:56]
    points = np.concatenate([entries[::-1], rng.integers(-300, 300, (500, 4))])
    pivots = choose_pivots(entries, 8)
    to_pivots = np.sqrt(distances(points, pivots)).astype(np.float32)
    numbers, errors, looked = nearest_entries(points, to_pivots, entries, pivots)
    every = distances(points, entries)
    assert (numbers == every.argmin(axis=1)).all() and (errors == every.min(axis=1)).all()
    assert looked < 0.3 * every.size


def test_few_short_and_repeated_vectors(spark):
    def compressed(rows):
        return compress_vectors(spark.createDataFrame(rows, SCHEMA)).vectors.collect()

    assert compressed([]) == [] and compressed([(1, None, 1)]) == []
    assert [r["error"] for r in compressed([(1, [], None), (1, [], 2)])] == [0, 0]
    odd = compressed([(None, [0.5, 0.25], None), (3, [0.5] * 5, 1), (3, [0.5] * 5, 1), (2, [], 1)])
    assert len(odd) == 4 and {r["error"] for r in odd} == {0}


def test_vector_job(spark, scratch):
    rows = made_up(60, 8)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/embeddings.parquet")
    expected, _ = plain_codes(rows)
    labels = {i: label for i, _, label in rows}
    result = jobs.vector_compression(spark, scratch).collect()
    assert len(result) == 60
    for r in result:
        codes, error = expected[r["vec_id"]]
        assert (r["code"], r["error"]) == ("".join(f"{c:02x}" for c in codes), error)
        assert r["label_error"] == sum(e for i, (_, e) in expected.items() if labels[i] == labels[r["vec_id"]])
