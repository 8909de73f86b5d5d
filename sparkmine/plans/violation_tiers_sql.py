"""Reference SQL (DuckDB dialect) for the violation-type clustering jobs with given centres.

The silhouette here forms every pair of points, the textbook definition; the Spark job gets the same
number from per-cluster moments without pairs. Learned k-means tiers have no statement here.
"""

from sparkmine.plans.violations_sql import VIOLATION_DESCRIPTION_COUNTS

VIOLATION_COUNT_FEATURES = f"""
SELECT violation, total, [CAST(total AS DOUBLE)] AS features FROM ({VIOLATION_DESCRIPTION_COUNTS}) c
"""

VIOLATION_TIERS_GIVEN_CENTRES = f"""
WITH c AS ({VIOLATION_DESCRIPTION_COUNTS}),
r AS (SELECT CAST(min(total) AS DOUBLE) AS lo, CAST(max(total) AS DOUBLE) AS hi FROM c),
d AS (
  SELECT violation, total,
         [abs(total - (lo + (hi - lo) * (2 * j + 1) / 10)) FOR j IN range(5)] AS dist
  FROM c, r
)
SELECT violation, total, CAST(list_position(dist, list_min(dist)) - 1 AS INTEGER) AS cluster FROM d
"""

_POINTS = f"""
p AS (SELECT row_number() OVER () AS pid, total, cluster FROM ({VIOLATION_TIERS_GIVEN_CENTRES}) g),
m AS (
  SELECT a.pid, a.cluster AS own, b.cluster AS other,
         sum(CAST(a.total - b.total AS DOUBLE) * CAST(a.total - b.total AS DOUBLE)) / count(*) AS md
  FROM p a JOIN p b ON a.pid <> b.pid GROUP BY 1, 2, 3
),
s AS (
  SELECT p.pid, p.cluster,
         (SELECT md FROM m WHERE m.pid = p.pid AND m.other = p.cluster) AS a,
         (SELECT min(md) FROM m WHERE m.pid = p.pid AND m.other <> p.cluster) AS b
  FROM p
),
scores AS (
  SELECT pid, CASE WHEN a IS NULL THEN 0.0 WHEN a = 0 AND b = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END AS score
  FROM s
)"""

VIOLATION_CLUSTER_SILHOUETTE = f"WITH {_POINTS}\nSELECT avg(score) AS silhouette FROM scores"

VIOLATION_CLUSTER_PROFILE = f"""
SELECT cluster, count(*)::BIGINT AS types, min(total)::BIGINT AS min_total, avg(total)::DOUBLE AS mean_total,
       max(total)::BIGINT AS max_total
FROM ({VIOLATION_TIERS_GIVEN_CENTRES}) g GROUP BY cluster
"""
