from __future__ import annotations

from hashlib import sha256

import pytest

from sparkmine.llm import jobs, merkle_manifest


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[list[str]]]]:
    """The top of a tree, and for each leaf the runs of siblings with its own place marked by None."""
    paths: list[list] = [[] for _ in leaves]
    below = [[i] for i in range(len(leaves))]
    nodes = leaves
    while len(nodes) > 1:
        parents, under = [], []
        for first in range(0, len(nodes), 8):
            run = nodes[first : first + 8]
            for i in range(len(run)):
                for leaf in below[first + i]:
                    paths[leaf].append([None if j == i else other for j, other in enumerate(run)])
            parents.append(digest(*run))
            under.append([leaf for group in below[first : first + 8] for leaf in group])
        nodes, below = parents, under
    return nodes[0], paths


def plain_leaf(doc_id, source, lang, n_chars, text) -> str:
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return digest(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def plain_manifest(rows: list[tuple]) -> dict:
    """``doc_id -> (leaf, subroot, root, proof, folded root)`` from rows ``(doc_id, lang, leaf, replacement)``."""
    trees: dict = {}
    for row in sorted(rows, key=lambda r: r[0]):
        trees.setdefault(row[1], []).append(row)
    langs = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    built = {lang: plain_tree([r[2] for r in trees[lang]]) for lang in langs}
    root, above = plain_tree([built[lang][0] for lang in langs])
    result = {}
    for lang, upper in zip(langs, above):
        subroot, paths = built[lang]
        for (doc_id, _, leaf, replacement), path in zip(trees[lang], paths):
            steps = path + upper
            for run in steps:
                replacement = digest(*(replacement if other is None else other for other in run))
            proof = digest(*(other for run in steps for other in run if other is not None))
            result[doc_id] = (leaf, subroot, root, proof, replacement)
    return result


COLUMNS = ("leaf", "subroot", "root", "proof_sha256", "folded_root")


@pytest.mark.parametrize("run_levels", [1, 3])
def test_manifest_equals_brute_force(spark, monkeypatch, run_levels):
    monkeypatch.setattr(merkle_manifest, "RUN", 8**run_levels)
    sizes = {None: 1, "de": 9, "en": 530, "fr": 8, "é": 65, **{f"x{i}": 2 for i in range(6)}}
    langs = [lang for lang, n in sizes.items() for _ in range(n)]
    rows = [(i * 31 % 1009, lang, digest(str(i)), digest(str(i) if i % 3 else f"changed {i}")) for i, lang in enumerate(langs)]
    table = spark.createDataFrame(rows, "doc_id bigint, lang string, leaf string, replacement string").repartition(7)
    found = {r["doc_id"]: tuple(r[c] for c in COLUMNS) for r in merkle_manifest.fold_manifest(table).collect()}
    assert found == plain_manifest(rows)


def test_manifest_job(spark, documents, scratch):
    rows = [(i, text, lang, "web") for i, (text, lang) in enumerate([("Äb C", "en"), (None, "en"), ("", None), ("low", None), ("É", "fr")] * 4)]
    documents(rows, extra=True).write.parquet(f"{scratch}/documents.parquet")
    leaves = [(i, lang, plain_leaf(i, source, lang, len(text or ""), text)) for i, text, lang, source in rows]
    expected = plain_manifest([(*leaf, leaf[2]) for leaf in leaves])
    found = {r["doc_id"]: r for r in jobs.dataset_manifest(spark, scratch).collect()}
    assert {i: tuple(r[c] for c in COLUMNS[:4]) for i, r in found.items()} == {i: e[:4] for i, e in expected.items()}
    changed = {i for i, r in found.items() if not r["verified"]}
    assert changed and all(rows[i][1] == "Äb C" for i in changed)
    assert all((r["folded_root"] == r["root"]) == r["verified"] for r in found.values())


def test_odd_rows(spark):
    schema = "doc_id bigint, lang string, leaf string, replacement string"
    assert merkle_manifest.fold_manifest(spark.createDataFrame([], schema)).count() == 0
    leaf = digest("a")
    rows = [(None, None, leaf, leaf), (2**60 + 1, None, leaf, leaf), (2**60 + 1, None, leaf, leaf)]
    found = merkle_manifest.fold_manifest(spark.createDataFrame(rows, schema)).collect()
    assert sorted(r["doc_id"] or 0 for r in found) == [0, 2**60 + 1, 2**60 + 1]
    assert {r["folded_root"] for r in found} == {digest(leaf, leaf, leaf)}
    alone = merkle_manifest.fold_manifest(spark.createDataFrame(rows[:1], schema)).first()
    assert alone["root"] == alone["subroot"] == leaf and alone["proof_sha256"] == digest()
