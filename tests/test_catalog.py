"""Table checks, the SQL runner and the approximate summaries."""

from __future__ import annotations

import pytest
from compare import assert_matches, duck
from pyspark.sql import functions as F

from sparkmine.operators import explore
from sparkmine.plans import catalog, catalog_sql, violations
from sparkmine.plans import violations_sql as VS
from sparkmine.sources.tables import INPUT_TABLES


def test_row_counts(spark, sf001):
    assert_matches(catalog.table_row_counts(spark, sf001), sf001, catalog_sql.TABLE_ROW_COUNTS)


def test_schemas_are_as_stored(spark, sf001):
    got = {(r["table_name"], r["position"]): (r["name"], r["data_type"]) for r in catalog.table_schemas(spark, sf001).collect()}
    assert got[("violations", 1)] == ("violation_id", "bigint")
    assert got[("invoice_lines", 5)] == ("invoice_date", "timestamp_ntz")
    assert got[("probe_baskets", 2)] == ("items", "array<string>")
    assert got[("feed_messages", 3)] == ("topic_partition", "int")
    for name in INPUT_TABLES:
        stored = duck(sf001, f"SELECT count(*) FROM (DESCRIBE {name})")[0][0]
        assert sum(1 for t, _ in got if t == name) == stored


def test_sql_runner_binds_parameters(spark, sf001):
    assert_matches(catalog.named_view_sql(spark, sf001), sf001, catalog_sql.OPEN_CASES_BY_BUREAU)
    text = "SELECT count(*) AS n FROM invoice_lines WHERE `stock_code` IN (:a, :b)"
    got = catalog.named_view_sql(spark, sf001, text, {"a": "12B'; --", "b": "nothing"}).first()["n"]
    assert got == 0


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_distinct_addresses_estimates(spark, data_root, root_name):
    root = str(data_root / root_name)
    got = {r["bureau"]: r["addresses"] for r in violations.approx_distinct_addresses_by_bureau(spark, root).collect()}
    exact = dict(duck(root, VS.APPROX_DISTINCT_ADDRESSES_BY_BUREAU))
    assert got.keys() == exact.keys()
    for bureau, n in exact.items():
        assert got[bureau] == n if n < 100 else abs(got[bureau] - n) <= 0.05 * n


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_heavy_hitters(spark, data_root, root_name):
    root = str(data_root / root_name)
    got = {r["violation"]: r["est_total"] for r in violations.approx_violation_heavy_hitters(spark, root).collect()}
    counts = dict(duck(root, "SELECT violation_description, count(*) FROM violations "
                              "WHERE violation_description IS NOT NULL GROUP BY 1"))
    m = sum(counts.values())
    assert {v for v, c in counts.items() if c >= 0.01 * m} <= got.keys()
    assert all(counts[v] >= 0.009 * m and abs(est - counts[v]) <= 0.001 * m for v, est in got.items())


def test_distinct_estimates_beyond_the_exact_range(spark):
    from sparkmine.operators import sketches

    # One hot group holds a third of the rows and 20,000 distinct values; the others are small.
    df = spark.range(0, 60_000, numPartitions=6).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' ELSE concat('g', CAST(id % 40 AS STRING)) END AS grp",
        "CAST(CASE WHEN id % 3 = 0 THEN id ELSE id % 97 END AS STRING) AS v",
    )
    got = {r["grp"]: r["n"] for r in sketches.approx_distinct_by(df, "grp", "v", "n").collect()}
    exact = {r["grp"]: r["n"] for r in df.groupBy("grp").agg(F.count_distinct("v").alias("n")).collect()}
    assert got.keys() == exact.keys()
    assert abs(got["hot"] - exact["hot"]) <= 0.05 * exact["hot"]
    assert all(got[g] == exact[g] for g in exact if g != "hot")


TYPES = {
    "violations": ["bigint", *["string"] * 7, "double", "double"],
    "invoice_lines": ["string", "string", "string", "bigint", "timestamp", "double", "bigint", "string"],
    "game_comments": ["bigint", *["string"] * 5],
}


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_export_profile_equals_the_tables(spark, data_root, root_name):
    root = str(data_root / root_name)
    got = {(r["table_name"], r["position"]): tuple(r)[2:] for r in catalog.export_profile(spark, root).collect()}
    for name, types in TYPES.items():
        columns = [row[0] for row in duck(root, f"DESCRIBE {name}")]
        counts = duck(root, f"SELECT {', '.join(f'count({c}), count(DISTINCT {c})' for c in columns)} FROM {name}")[0]
        for i, (column, kind) in enumerate(zip(columns, types)):
            shown = column if name != "game_comments" else f"_c{i}"
            assert got.pop((name, i + 1)) == (shown, kind, *counts[2 * i : 2 * i + 2])
    assert not got


def test_column_types_fit_every_value(spark):
    """Texts made up for the test, one column for each case."""
    cases = {
        "bigint": ["1", "+2", "-9223372036854775808"], "double": ["1", "9223372036854775808", "1e5"], "string": ["1", " 2", None],
        "timestamp": ["2024-02-29 10:00:00", "2024-02-29T10:00", None],
    }
    odd = {"bad date": ["2023-02-29 10:00:00"] * 3, "empty text": ["", "1", "1"], "nothing": [None] * 3, "day only": ["2024-01-01"] * 3}
    table = spark.createDataFrame(list(zip(*cases.values(), *odd.values())), ", ".join(f"`{n}` string" for n in [*cases, *odd]))
    got = {r["name"]: r["inferred_type"] for r in explore.profile_columns(table).collect()}
    assert got == {**{name: name for name in cases}, **{name: "string" for name in odd}}
    assert explore.profile_columns(table.limit(0)).where("filled = 0 and inferred_type = 'string'").count() == 8


def test_survey_of_inferred_export(spark, sf001, odd):
    for root in (sf001, odd):
        assert_matches(violations.violation_survey_from_csv(spark, root), root, VS.VIOLATION_SURVEY)
