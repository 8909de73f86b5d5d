from __future__ import annotations

import random
import tracemalloc

import numpy as np

from sparkmine.llm import benchmark_tiles
from sparkmine.llm.benchmark_tiles import find_leaks, greedy_tiles, remove_leaking_documents


def plain_tiles(text: list, item: list, shortest: int) -> int:
    """Words of ``item`` under greedy string tiles, by comparing every pair of places."""
    text_free, item_free, covered = [True] * len(text), [True] * len(item), 0
    while True:
        runs = []
        for a in range(len(text)):
            for b in range(len(item)):
                n = 0
                while a + n < len(text) and b + n < len(item) and text[a + n] == item[b + n] and text_free[a + n] and item_free[b + n]:
                    n += 1
                if n >= shortest:
                    runs.append((n, a, b))
        if not runs:
            return covered
        longest = max(runs)[0]
        for n, a, b in sorted(runs, key=lambda r: (r[1] - r[2], r[1])):
            if n == longest and all(text_free[a : a + n]) and all(item_free[b : b + n]):
                text_free[a : a + n] = item_free[b : b + n] = [False] * n
                covered += n


def test_tiles_equal_brute_force(monkeypatch):
    rng = random.Random(4)
    for _ in range(60):
        text = [rng.randint(1, 3) for _ in range(rng.randint(0, 40))]
        item = [rng.randint(1, 3) for _ in range(rng.randint(1, 25))]
        monkeypatch.setattr(benchmark_tiles._longest_runs, "__defaults__", (rng.choice((1, 7, 1_000_000)),))
        tiles = greedy_tiles(np.array(text, np.int64), np.array(item, np.int64), 3)
        assert sum(n for _, _, n in tiles) == plain_tiles(text, item, 3)
        assert all(text[a : a + n] == item[b : b + n] for a, b, n in tiles)


def test_reordered_passages_are_found_and_short_overlaps_are_not(spark, documents):
    item = [f"t{i}" for i in range(40)]
    noise = [f"n{i}" for i in range(100)]
    rows = [
        (1, " ".join(noise + item + noise)),
        (2, " ".join(noise + item[20:] + noise + item[:20])),  # halves swapped
        (3, " ".join(noise + item[:30] + noise)),  # three quarters only
        (4, " ".join(w for w in item for w in (w, "x"))),  # same words, never in a row
        (5, (" ".join(item) + "!").upper().replace(" ", ",\n")),
        (6, None),
        (7, ""),
        (None, " ".join(item)),
        (8, " ".join(noise * 300 + item)),
    ]
    items = [(1, " ".join(item)), (2, "too short"), (3, None), (4, "")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    for slice_chars in (50_000_000, 50):
        found = find_leaks(documents(rows, extra=True), benchmark, slice_chars=slice_chars).collect()
        assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 1), (2, 1), (5, 1), (8, 1), (None, 1)}
        assert {r["doc_id"]: r["n_tiles"] for r in found}[2] == 2
    kept = remove_leaking_documents(documents(rows), benchmark)
    assert {r["doc_id"] for r in kept.collect()} == {3, 4, 6, 7}
    nothing = spark.createDataFrame([], "item_id bigint, text string")
    assert find_leaks(documents(rows), nothing).count() == 0
    assert find_leaks(documents([]), benchmark).count() == 0


def test_items_in_scripts_without_spaces_are_found(spark, documents):
    items = [(1, "水在多少度时会沸腾？"), (2, "日本で一番高い山は何ですか"), (3, "น้ำเดือดที่อุณหภูมิเท่าใด")]
    rows = [(i, f"前文如下{text}后文 and more") for i, text in items] + [(4, "水在这里很少沸腾，山也不高。"), (5, "plain words only")]
    found = find_leaks(documents(rows), spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 1), (2, 2), (3, 3)}


def test_texts_of_one_repeated_word_need_little_memory():
    text, item = np.ones(100_000, np.int64), np.ones(200, np.int64)
    tracemalloc.start()
    assert greedy_tiles(text, item) == [(0, 0, 200)]
    assert tracemalloc.get_traced_memory()[1] < 300_000_000
    tracemalloc.stop()


def test_short_items_are_found_where_they_fill_a_line(spark, documents):
    rows = [(1, "Quiz:\n - Who wrote Faust?\nGoethe"), (2, "Nobody knows who wrote Faust in that year."), (3, "WHO WROTE FAUST")]
    items = spark.createDataFrame([(7, "Who wrote Faust?")], "item_id bigint, text string")
    assert {(r["doc_id"], r["item_id"]) for r in find_leaks(documents(rows), items).collect()} == {(1, 7), (3, 7)}
    assert [r["doc_id"] for r in remove_leaking_documents(documents(rows, extra=True), items).collect()] == [2]
