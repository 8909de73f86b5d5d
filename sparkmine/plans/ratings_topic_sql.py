"""What the jobs over the partitioned review topic return, as DuckDB statements over the same tables."""

from sparkmine.plans.game_feed_sql import decoded
from sparkmine.plans.garments_sql import lenient_int

PARTITIONED_FEED_SEGMENTS = """
SELECT position, (position // 100000)::INT, topic_partition, record_offset,
       CASE WHEN json_valid(value) AND json_type(value) = 'VARCHAR' THEN regexp_replace(value ->> '$', '\\n\\z', '') END
FROM (
    SELECT *, row_number() OVER (ORDER BY record_ts, topic, topic_partition, record_offset) - 1 AS position
    FROM (SELECT DISTINCT * FROM partitioned_feed)
)
"""

TITLE_BAD_REVIEW_BURSTS = (
    decoded("partitioned_feed")
    + f""",
bad AS (
  SELECT NULLIF(parts[2], '') AS title, record_ts, NULLIF(parts[6], '') AS username, {lenient_int('parts[4]')} AS score
  FROM c WHERE reason IS NULL
),
marked AS (
  SELECT *, coalesce(record_ts - lag(record_ts) OVER by_time > INTERVAL 2 MINUTES, true) AS starts
  FROM bad WHERE title IS NOT NULL AND score <= 4
  WINDOW by_time AS (PARTITION BY title ORDER BY record_ts)
),
numbered AS (
  SELECT *, count(*) FILTER (starts) OVER (PARTITION BY title ORDER BY record_ts) AS run FROM marked
)
SELECT title, min(record_ts), max(record_ts), count(*), count(DISTINCT username), avg(score)
FROM numbered GROUP BY title, run HAVING count(*) >= 10
"""
)
