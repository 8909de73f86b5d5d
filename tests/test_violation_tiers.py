"""Violation-type clustering: given-centre jobs against SQL, the learned tiers by their laws, and the
silhouette against a brute-force pairwise computation."""

from __future__ import annotations

import pytest
from compare import assert_matches

from sparkmine.operators import clustering as C
from sparkmine.plans import violation_tiers as VT
from sparkmine.plans import violation_tiers_sql as S

CASES = [
    (VT.violation_count_features, S.VIOLATION_COUNT_FEATURES),
    (VT.violation_tiers_given_centres, S.VIOLATION_TIERS_GIVEN_CENTRES),
    (VT.violation_cluster_silhouette, S.VIOLATION_CLUSTER_SILHOUETTE),
    (VT.violation_cluster_profile, S.VIOLATION_CLUSTER_PROFILE),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches(job(spark, odd), odd, sql)


def _brute_silhouette(points):
    by = {}
    for x, c in points:
        by.setdefault(c, []).append(x)
    scores = []
    for i, (x, c) in enumerate(points):
        own = [y for j, (y, d) in enumerate(points) if d == c and j != i]
        if not own:
            scores.append(0.0)
            continue
        a = sum((x - y) ** 2 for y in own) / len(own)
        b = min(sum((x - y) ** 2 for y in ys) / len(ys) for d, ys in by.items() if d != c)
        scores.append(0.0 if a == b == 0 else (b - a) / max(a, b))
    return sum(scores) / len(scores)


def test_silhouette_small_golden_case(spark):
    points = [(1, 0), (2, 0), (4, 0), (10, 1), (13, 1), (50, 2)]
    df = spark.createDataFrame(points, "total long, cluster int")
    got = C.silhouette(df, "total", "cluster").first()["silhouette"]
    assert got == pytest.approx(0.765035, abs=1e-6)
    assert got == pytest.approx(_brute_silhouette(points), rel=1e-12)


def test_silhouette_on_doubles_matches_brute_force(spark):
    points = [(0.5, 0), (1.25, 0), (7.0, 1), (7.5, 1), (7.75, 1), (20.0, 2), (21.5, 2)]
    df = spark.createDataFrame(points, "total double, cluster int")
    assert C.silhouette(df, "total", "cluster").first()["silhouette"] == pytest.approx(_brute_silhouette(points))


def test_silhouette_refuses_a_single_cluster(spark):
    df = spark.createDataFrame([(1, 0), (2, 0)], "total long, cluster int")
    with pytest.raises(ValueError):
        C.silhouette(df, "total", "cluster")


def test_nearest_centre_ties_go_to_the_smaller_index(spark):
    df = spark.createDataFrame([(5,), (15,), (0,), (30,)], "total long")
    got = [r["cluster"] for r in C.assign_to_centres(df, "total", [0.0, 10.0, 20.0]).collect()]
    assert got == [0, 1, 0, 2]


def test_learned_tiers_obey_their_laws(spark, sf001, scratch):
    tiers = VT.violation_frequency_tiers(spark, sf001, report=f"{scratch}/silhouette").collect()
    by_total = sorted((r["total"], r["tier"]) for r in tiers)
    assert all(t1 <= t2 for (_, t1), (_, t2) in zip(by_total, by_total[1:]))
    used = sorted({t for _, t in by_total})
    assert used == list(range(len(used))) and len(used) <= 5
    assert len({r["violation"] for r in tiers}) == len(tiers)
    reported = spark.read.parquet(f"{scratch}/silhouette").first()["silhouette"]
    points = [(r["total"], r["tier"]) for r in tiers]
    assert reported == pytest.approx(_brute_silhouette(points), rel=1e-9)
    assert -1 <= reported <= 1


def test_learned_centres_are_ordered_and_near_their_means(spark, sf001):
    tiers, centres = VT.learn_tiers(spark, sf001)
    rows = tiers.collect()
    totals = [r["total"] for r in rows]
    values = [c for _, c in centres]
    assert values == sorted(values) and len(set(values)) == len(values)
    assert min(totals) <= values[0] and values[-1] <= max(totals)
    for tier, centre in centres:
        members = [r["total"] for r in rows if r["tier"] == tier]
        assert members and abs(sum(members) / len(members) - centre) <= max(1e-4, 1e-6 * centre) + 1e-9


def test_tiers_are_reproducible(spark, sf001):
    first = sorted((r["violation"] or "", r["total"], r["tier"]) for r in VT.learn_tiers(spark, sf001)[0].collect())
    second = sorted((r["violation"] or "", r["total"], r["tier"]) for r in VT.learn_tiers(spark, sf001)[0].collect())
    assert first == second


def test_tiers_with_fewer_distinct_counts_than_k(spark):
    # Counts made up for the test: three distinct values, repeated, for five requested tiers.
    rows = [(f"t{i}", total) for i, total in enumerate([5, 5, 5, 40, 40, 900, 900, 900, 900])]
    df = spark.createDataFrame(rows, "violation string, total long")
    tiers, centres = C.fit_tiers(df, "total", k=5, seed=1)
    by_total = {r["total"]: r["tier"] for r in tiers.collect()}
    assert by_total == {5: 0, 40: 1, 900: 2}
    assert [t for t, _ in centres] == [0, 1, 2]
