"""Reference SQL (DuckDB dialect) for the table checks and the worked SQL-runner example."""

from sparkmine.sources.tables import INPUT_TABLES

TABLE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*)::BIGINT AS total FROM {name}" for name in INPUT_TABLES
)

OPEN_CASES_BY_BUREAU = """
SELECT department_bureau AS bureau, count(violation_id)::BIGINT AS cases
FROM violations WHERE violation_status = 'OPEN' GROUP BY department_bureau
"""
