from __future__ import annotations

import random

import xxhash

from sparkmine.llm.simhash_groups import (
    covering_masks,
    fingerprint,
    keep_one_of_each_group,
    near_duplicate_groups,
    near_links,
)
from sparkmine.llm.components import connected_components


def plain_fingerprint(text: str | None) -> int:
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c if c not in "\t\n\v\f\r" else " " for c in text or "").split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) if hashes else 0


def groups_by_brute_force(prints: dict[int, int], distance: int) -> dict[int, int]:
    root = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_every_pair_within_the_distance_shares_a_mask():
    masks = covering_masks(list(range(64)), 3)
    rng = random.Random(1)
    for _ in range(3000):
        differing = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(mask & differing == 0 for mask in masks)
    assert len(masks) == 15 and min(m.bit_count() for m in masks) >= 32


def test_fingerprint_matches_plain_definition():
    for text in (None, "", " \n", "One", "One two", "A b C", "É È à b c\td\ne É", "the the the the the", "x" * 5000, "w " * 300):
        assert fingerprint(text) == plain_fingerprint(text)


def test_groups_equal_brute_force(spark, documents):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(400)]
    rows = []
    for i in range(40):
        words = rng.choices(vocabulary, k=rng.randint(3, 200))
        for j in range(6):
            if j:
                words = list(words)
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append((6 * i + j, " ".join(words)))
    rows += [(900, None), (901, ""), (902, "  "), (903, rows[0][1].upper())]
    rng.shuffle(rows)
    expected = groups_by_brute_force({d: plain_fingerprint(t) for d, t in rows}, 3)
    got = near_duplicate_groups(documents(rows, extra=True)).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == expected
    assert len(set(expected.values())) < len(rows)


def test_full_buckets_are_dealt_out_again_without_losing_links(spark):
    rng = random.Random(9)
    centre = rng.getrandbits(63)
    prints = {centre}
    while len(prints) < 400:  # a tight cloud: many fingerprints that agree on most masks
        value = centre
        for bit in rng.sample(range(63), rng.randint(1, 5)):
            value ^= 1 << bit
        prints.add(value)
    table = spark.createDataFrame([(p,) for p in prints], "print bigint")
    links = near_links(table, 3, bucket_prints=20)
    found = {r["node"]: r["root"] for r in connected_components(links).collect()}
    expected = groups_by_brute_force({p: p for p in prints}, 3)
    assert {p: found.get(p, p) for p in prints} == expected


def test_one_of_each_group_stays(documents):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(3, text), (7, text), (7, text), (2, "else"), (2, "else"), (None, text), (9, None), (10, "")]
    table = documents(rows, extra=True)
    kept = keep_one_of_each_group(table)
    assert kept.columns == table.columns
    ids = sorted((r["doc_id"] is None, r["doc_id"]) for r in kept.collect())
    assert ids == [(False, 2), (False, 3), (False, 9), (True, None)]
    assert keep_one_of_each_group(documents([])).count() == 0
