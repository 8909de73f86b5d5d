"""Violations exploration jobs against their reference SQL, on the regular and the odd-rows tables."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import assert_matches

from sparkmine.functions.columns import lenient_int, parse_mdy_date
from sparkmine.operators import explore, grid
from sparkmine.plans import violations as V
from sparkmine.plans import violations_sql as S

CASES = [
    (V.violation_survey, S.VIOLATION_SURVEY),
    (V.distinct_addresses, S.DISTINCT_ADDRESSES),
    (V.violation_description_counts, S.VIOLATION_DESCRIPTION_COUNTS),
    (V.top_violations, S.TOP_VIOLATIONS),
    (V.bureau_case_counts, S.BUREAU_CASE_COUNTS),
    (V.daily_violation_counts, S.DAILY_VIOLATION_COUNTS),
    (V.latest_violation_days, S.LATEST_VIOLATION_DAYS),
    (V.violations_preview, S.VIOLATIONS_PREVIEW),
    (V.violation_bad_dates, S.VIOLATION_BAD_DATES),
    (V.violation_hot_spots, S.VIOLATION_HOT_SPOTS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches(job(spark, odd), odd, sql)


def test_load_writes_typed_table(spark, sf001, scratch):
    out = V.violations_load(spark, sf001, out=f"{scratch}/violations")
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["bigint", "date", "string", "string", "string"]
    assert_matches(out, sf001, S.VIOLATIONS_LOAD)


def test_date_parsing_edge_cases(spark):
    texts = ["03/15/2018", "3/5/2018", "02/30/2018", "3/5/2018 00:00", "2018-03-05", "", None, " 3/5/2018", "3/5/18"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_mdy_date("t")).collect()]
    assert got == [dt.date(2018, 3, 15), dt.date(2018, 3, 5)] + [None] * 7


def test_lenient_int_edge_cases(spark):
    texts = ["x", "7.9", "-7.9", " 6", "8.0", "1e3", "", None, "NaN", "Infinity", "2147483648", "2147483647.5", "12a"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(lenient_int("t")).collect()]
    assert got == [None, 7, -7, 6, 8, 1000, None, None, None, None, None, 2147483647, None]


def test_value_counts_keeps_null_group_with_zero(spark):
    df = spark.createDataFrame([("a",), (None,), (None,)], "v string")
    got = sorted(explore.value_counts(df, "v").collect(), key=lambda r: (r[0] is None, r[0]))
    assert [tuple(r) for r in got] == [("a", 1), (None, 0)]


def test_number_rows_is_a_dense_global_order(spark):
    df = spark.range(0, 5000, numPartitions=7).selectExpr("id", "(id * 7919) % 5000 AS k")
    numbered = explore.number_rows(df, [df.k.asc()]).collect()
    assert sorted((r.k, r.rank) for r in numbered) == [(k, k + 1) for k in range(5000)]


def test_bureau_top_violations(spark, sf001, odd):
    for root in (sf001, odd):
        assert_matches(V.bureau_top_violations(spark, root), root, S.BUREAU_TOP_VIOLATIONS)


def test_yearly_violation_counts(spark, sf001, odd):
    for root in (sf001, odd):
        assert_matches(V.yearly_violation_counts(spark, root), root, S.YEARLY_VIOLATION_COUNTS)


def test_number_rows_with_a_hot_sort_key(spark):
    # A third of the rows share one sort value; ties are broken by id so every position is fixed.
    df = spark.range(0, 6000, numPartitions=5).selectExpr("id", "CASE WHEN id % 3 = 0 THEN 7 ELSE id END AS k")
    rows = explore.number_rows(df, [df.k.asc(), df.id.asc()]).collect()
    expected = sorted((r.k, r.id) for r in rows)
    assert sorted((r.rank, r.k, r.id) for r in rows) == [(i + 1, k, i_) for i, (k, i_) in enumerate(expected)]


def test_neighbourhood_scores_equal_brute_force(spark):
    """Made-up squares: a busy corner, a lone square far away, and the equator with negative numbers."""
    cells = {(r, c): 1 + (r * c) % 3 for r in range(-4, 5) for c in range(-3, 6)} | {(4, 5): 90, (4, 4): 70, (3, 5): 60, (100, 100): 5}
    table = spark.createDataFrame([(*k, v) for k, v in cells.items()], "cell_row int, cell_col int, violations bigint")
    values = list(cells.values())
    n, mean = len(values), sum(values) / len(values)
    spread = (sum((v - mean) ** 2 for v in values) / n) ** 0.5
    scores = {(r["cell_row"], r["cell_col"]): r["z_score"] for r in grid.neighbourhood_scores(table, "violations").collect()}
    assert scores.keys() == cells.keys()
    for r, c in cells:
        near = [v for (a, b), v in cells.items() if abs(a - r) <= 1 and abs(b - c) <= 1]
        k = len(near)
        assert scores[r, c] == pytest.approx((sum(near) - k * mean) / (spread * ((n * k - k * k) / (n - 1)) ** 0.5))
    assert scores[4, 5] > 1.96 > scores[0, 0]


@pytest.mark.parametrize("values", [[], [3], [2, 2, 2]])
def test_scores_without_contrast_are_missing(spark, values):
    table = spark.createDataFrame([(i, 0, v) for i, v in enumerate(values)], "cell_row int, cell_col int, violations bigint")
    assert [r["z_score"] for r in grid.neighbourhood_scores(table, "violations").collect()] == [None] * len(values)
