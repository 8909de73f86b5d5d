"""Reference SQL (DuckDB dialect) for the review-feed jobs over the raw ``feed_messages`` and
``game_comments`` tables.

The CSV line inside each record is split with a field regex (quoted fields may hold commas, doubled
quotes and line breaks), independently of Spark's CSV parser. Learned outputs (models, top-N lists,
answers) have no statement here; the tests check them by their laws.
"""

from sparkmine.plans.garments_sql import lenient_int

SEGMENT_SIZE = 100_000

# One copy per (topic, partition, offset), the decoded line, its fields and the quarantine reason.
_DECODED = r"""
WITH r AS (
  SELECT DISTINCT ON (topic, topic_partition, record_offset) record_offset, topic, topic_partition, record_ts, value
  FROM feed_messages
),
d AS (
  SELECT record_offset, record_ts, value,
         CASE WHEN value LIKE '"%' AND value LIKE '%"' AND length(value) >= 2 AND json_valid(value)
              THEN regexp_replace(json_extract_string(value, '$'), '\n$', '') END AS line
  FROM r
),
f AS (
  SELECT record_offset, record_ts, value, line,
         list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
                        lambda x: CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END) AS parts
  FROM d
),
c AS (
  SELECT record_offset, record_ts, value, line, parts,
         CASE WHEN line IS NULL THEN 'not_json'
              WHEN regexp_full_match(line, '\s*') THEN 'empty'
              WHEN len(parts) <> 6 OR regexp_matches(regexp_replace(line, '"[^"]*"', '', 'g'), '[\r\n]') THEN 'field_count'
              WHEN NOT (regexp_full_match(parts[1], '[+-]?[0-9]+') AND TRY_CAST(parts[1] AS BIGINT) IS NOT NULL)
                THEN 'bad_row_no'
         END AS reason
  FROM f
)
"""


def decoded(table: str) -> str:
    """The same steps for another table of topic records."""
    return _DECODED.replace("feed_messages", table)


FEED_DECODE = (
    _DECODED
    + """
SELECT record_offset, CAST(parts[1] AS BIGINT) AS row_no, NULLIF(parts[2], '') AS title,
       NULLIF(parts[3], '') AS platform, NULLIF(parts[4], '') AS userscore, NULLIF(parts[5], '') AS comment,
       NULLIF(parts[6], '') AS username
FROM c WHERE reason IS NULL
"""
)

FEED_QUARANTINE = _DECODED + "SELECT record_offset, reason, value FROM c WHERE reason IS NOT NULL"

FEED_SEGMENTS = (
    _DECODED + f"SELECT CAST(record_offset // {SEGMENT_SIZE} AS INTEGER) AS segment, record_offset, line FROM c"
)

FEED_SEGMENT_PROGRESS = f"""
SELECT CAST(record_offset // {SEGMENT_SIZE} AS INTEGER) AS segment, count(*)::BIGINT AS records,
       count(*) = {SEGMENT_SIZE} AS complete
FROM (SELECT DISTINCT topic, topic_partition, record_offset FROM feed_messages) GROUP BY 1
"""

SEGMENT_RATINGS = f"""
SELECT CAST(record_offset // {SEGMENT_SIZE} AS INTEGER) AS segment, record_offset, username, title,
       {lenient_int('userscore')} AS userscore
FROM ({FEED_DECODE}) v
"""

GAME_SCORES_CLEAN = f"""
SELECT row_no, username, title, {lenient_int('userscore')} AS userscore FROM game_comments
"""

APPROX_SEGMENT_AUDIENCE = f"""
SELECT segment, count(DISTINCT username)::BIGINT AS users, count(DISTINCT title)::BIGINT AS titles
FROM ({SEGMENT_RATINGS}) s GROUP BY segment
"""

SEGMENT_DICTIONARIES = f"""
WITH s AS ({SEGMENT_RATINGS}),
c AS (
  SELECT segment, 'user' AS field, username AS label, count(*) AS rows FROM s WHERE username IS NOT NULL GROUP BY 1, 3
  UNION ALL
  SELECT segment, 'title' AS field, title AS label, count(*) AS rows FROM s WHERE title IS NOT NULL GROUP BY 1, 3
)
SELECT segment, field, label,
       CAST(row_number() OVER (PARTITION BY segment, field ORDER BY rows DESC, label ASC) - 1 AS INTEGER) AS id,
       rows::BIGINT AS rows
FROM c
"""

SEGMENT_MODELS_FIT = f"""
WITH s AS ({SEGMENT_RATINGS}),
p AS ({FEED_SEGMENT_PROGRESS})
SELECT s.segment, count(*)::BIGINT AS ratings, count(DISTINCT username)::BIGINT AS users,
       count(DISTINCT title)::BIGINT AS titles, any_value(p.complete) AS complete
FROM s JOIN p USING (segment)
WHERE username IS NOT NULL AND title IS NOT NULL AND userscore IS NOT NULL
GROUP BY s.segment
"""

FEED_SEGMENT_LAG = f"""
WITH r AS (SELECT DISTINCT ON (topic, topic_partition, record_offset) record_offset, record_ts FROM feed_messages),
w AS (SELECT CAST(record_offset // {SEGMENT_SIZE} AS INTEGER) AS segment, record_offset, record_ts,
             max(record_ts) OVER (PARTITION BY record_offset // {SEGMENT_SIZE} ORDER BY record_offset
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
      FROM r),
l AS (SELECT *, CASE WHEN epoch_us(before) - epoch_us(record_ts) > 0 THEN epoch_us(before) - epoch_us(record_ts) END AS lag
      FROM w)
SELECT segment, count(*)::BIGINT AS records, min(record_ts) AS first_ts, max(record_ts) AS last_ts,
       count(lag)::BIGINT AS late_records, coalesce(max(lag), 0) / 1000000.0 AS max_lag_seconds
FROM l GROUP BY segment
"""

TITLE_HOURLY_SCORES = (
    _DECODED
    + f"""
SELECT date_trunc('hour', record_ts) AS hour, NULLIF(parts[2], '') AS title, count(*)::BIGINT AS reviews,
       count({lenient_int('parts[4]')})::BIGINT AS scored, avg({lenient_int('parts[4]')}) AS mean_score
FROM c WHERE reason IS NULL GROUP BY ALL
"""
)
