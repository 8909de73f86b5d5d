"""Reference SQL (DuckDB dialect) for the violations exploration jobs.

Each constant states, over the raw ``violations`` table, what the job of the same name returns; the test
suite runs both and compares. They are specifications, not code paths: the jobs themselves run on Spark.
"""

# Month/day/year text to a date: one or two digits for month and day, four for the year, nothing else.
MDY_DATE = (
    "CASE WHEN regexp_full_match(violation_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
    "THEN try_strptime(violation_date, '%m/%d/%Y')::DATE END"
)

VIOLATIONS_LOAD = f"""
SELECT violation_id, {MDY_DATE} AS violation_date, violation_description, department_bureau, address
FROM violations
"""

VIOLATION_SURVEY = f"""
SELECT count(*)::BIGINT AS total_rows,
       (count(DISTINCT address) + max(CASE WHEN address IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_addresses,
       (count(DISTINCT violation_description)
        + max(CASE WHEN violation_description IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_descriptions,
       (count(DISTINCT department_bureau)
        + max(CASE WHEN department_bureau IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_bureaus,
       (count(DISTINCT {MDY_DATE}) + max(CASE WHEN ({MDY_DATE}) IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_dates
FROM violations
"""

DISTINCT_ADDRESSES = "SELECT DISTINCT address FROM violations"

VIOLATION_DESCRIPTION_COUNTS = """
SELECT violation_description AS violation, count(violation_description)::BIGINT AS total
FROM violations GROUP BY violation_description
"""

TOP_VIOLATIONS = f"""
SELECT CAST(row_number() OVER (ORDER BY total DESC, violation ASC NULLS LAST) AS INTEGER) AS rank, violation, total
FROM ({VIOLATION_DESCRIPTION_COUNTS}) c
ORDER BY rank LIMIT 20
"""

BUREAU_CASE_COUNTS = """
SELECT CAST(row_number() OVER (ORDER BY total_cases DESC, bureau ASC NULLS LAST) AS INTEGER) AS rank,
       bureau, total_cases
FROM (SELECT department_bureau AS bureau, count(department_bureau)::BIGINT AS total_cases
      FROM violations GROUP BY department_bureau) c
"""

DAILY_VIOLATION_COUNTS = f"""
SELECT {MDY_DATE} AS violation_date, count(violation_date)::BIGINT AS total
FROM violations GROUP BY 1
"""

LATEST_VIOLATION_DAYS = f"""
SELECT CAST(row_number() OVER (ORDER BY violation_date DESC) AS INTEGER) AS rank, violation_date, total
FROM ({DAILY_VIOLATION_COUNTS}) d
WHERE violation_date IS NOT NULL
ORDER BY rank LIMIT 20
"""

VIOLATIONS_PREVIEW = """
SELECT violation_id, violation_date, violation_description, department_bureau, address
FROM violations ORDER BY violation_id LIMIT 20
"""

VIOLATION_BAD_DATES = f"""
SELECT violation_id, violation_date FROM violations
WHERE violation_date IS NOT NULL AND ({MDY_DATE}) IS NULL
"""

# Exact figures the estimates are compared with; at the test scales the sketches are exact.
APPROX_DISTINCT_ADDRESSES_BY_BUREAU = """
SELECT department_bureau AS bureau, count(DISTINCT address)::BIGINT AS addresses
FROM violations GROUP BY department_bureau
"""

APPROX_VIOLATION_HEAVY_HITTERS = """
WITH c AS (SELECT violation_description AS violation, count(*)::BIGINT AS est_total
           FROM violations WHERE violation_description IS NOT NULL GROUP BY 1)
SELECT violation, est_total FROM c WHERE est_total >= 0.01 * (SELECT sum(est_total) FROM c)
"""

BUREAU_TOP_VIOLATIONS = """
WITH c AS (SELECT department_bureau AS bureau, violation_description AS violation, count(*)::BIGINT AS total
           FROM violations WHERE violation_description IS NOT NULL GROUP BY 1, 2),
r AS (SELECT bureau, CAST(row_number() OVER (PARTITION BY bureau ORDER BY total DESC, violation ASC) AS INTEGER) AS rank,
             violation, total FROM c)
SELECT bureau, rank, violation, total FROM r WHERE rank <= 3
"""

YEARLY_VIOLATION_COUNTS = f"""
SELECT CAST(year({MDY_DATE}) AS INTEGER) AS year, count(*)::BIGINT AS total
FROM violations WHERE ({MDY_DATE}) IS NOT NULL GROUP BY 1
"""

VIOLATION_HOT_SPOTS = """
WITH cells AS (
  SELECT CAST(floor(CAST(round(latitude * 1000000) AS BIGINT) / 5000) AS INTEGER) AS r,
         CAST(floor(CAST(round(longitude * 1000000) AS BIGINT) / 5000) AS INTEGER) AS c, count(*)::BIGINT AS x
  FROM (SELECT DISTINCT ON (violation_id) * FROM violations WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)
  GROUP BY ALL
),
whole AS (SELECT count(*)::DOUBLE AS n, sum(x) / count(*)::DOUBLE AS m, sqrt((count(*) * sum(x * x) - sum(x) * sum(x))::DOUBLE) / count(*) AS s FROM cells),
near AS (
  SELECT a.r, a.c, a.x, count(*)::DOUBLE AS k, sum(b.x)::DOUBLE AS t
  FROM cells a JOIN cells b ON b.r BETWEEN a.r - 1 AND a.r + 1 AND b.c BETWEEN a.c - 1 AND a.c + 1 GROUP BY ALL
),
scored AS (
  SELECT r, c, x, CASE WHEN n > 1 THEN (t - k * m) / nullif(s * sqrt((n * k - k * k) / (n - 1)), 0) END AS z FROM near, whole
)
SELECT r, c, x, z, coalesce(z >= 1.96, false) FROM scored
"""
