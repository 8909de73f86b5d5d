from __future__ import annotations

import random

import numpy as np

from sparkmine.llm.jobs import document_quality
from sparkmine.llm.quality_trees import document_statistics, fit_quality, fit_trees, score_quality


def test_array_traversal_equals_walking_each_tree():
    rng = np.random.default_rng(1)
    rows = rng.random((500, 4))
    labels = ((rows[:, 0] > 0.4) ^ (rows[:, 2] > 0.7)).astype(float)
    trees = fit_trees(rows, labels, trees=12, depth=3)
    for row, score in zip(rows[:50], trees.score(rows[:50])):
        total = trees.base
        for tree in range(12):
            node = 0
            while node < 7:
                node = 2 * node + 1 + int(row[trees.statistic[tree, node]] > trees.limit[tree, node])
            total += trees.value[tree, node - 7]
        assert abs(score - 1 / (1 + np.exp(-total))) < 1e-12
    assert ((trees.score(rows) > 0.5) == labels).mean() > 0.97


def test_held_out_quality(spark, data_root):
    scored = document_quality(spark, str(data_root / "sf0.1"))
    labels = spark.read.parquet(str(data_root / "sf0.1" / "labels.parquet"))
    held_out = scored.where("held_out").join(labels, "doc_id").toPandas()
    assert ((held_out["predicted"] == held_out["quality"]).mean()) > 0.97


def test_odd_rows(spark, documents):
    rng = random.Random(3)
    # Made-up texts: good ones in sentences, bad ones full of symbols.
    good = [(i, " ".join(rng.choices(["some", "plain", "words", "here,", "there."], k=60))) for i in range(80)]
    bad = [(100 + i, " ".join(rng.choices(["##a", "$$$", "%b%", "&&"], k=60))) for i in range(80)]
    rows = [*good, *bad, (300, None), (301, ""), (None, "x"), (302, "a" * 200_000), (302, "a" * 200_000)]
    labels = [(i, 1) for i, _ in good] + [(i, 0) for i, _ in bad] + [(None, 1), (300, None), (5, 1), (999, 1)]
    labels = spark.createDataFrame(labels, "doc_id bigint, quality int")
    table = documents(rows, extra=True)
    scores = [(r["doc_id"], r["score"]) for r in score_quality(table, fit_quality(table, labels)).collect()]
    assert len(scores) == len(rows) and all(0 <= s <= 1 for _, s in scores)
    assert all(s > 0.5 for i, s in scores if i is not None and i < 80) and all(s < 0.5 for i, s in scores if i and 100 <= i < 200)
    untrained = fit_quality(table, labels.where("false"))
    assert score_quality(table, untrained).count() == len(rows)
    assert score_quality(documents([]), untrained).count() == 0
    assert document_statistics(" \n") == document_statistics(None)
