"""Reference SQL (DuckDB dialect) for the clothing-ratings ingest, validation and split jobs.

The learned parts of the recommender (factors, predictions, top-N lists) cannot be stated in SQL; the
test suite checks those by their laws instead.
"""

_TRIM = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def lenient_int(x: str) -> str:
    """Text read as a decimal number, truncated toward zero; NULL when not a number or out of 32-bit range."""
    t = _TRIM.format(x=x)
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST(trunc(TRY_CAST({t} AS DOUBLE)) AS INTEGER) END"
    )


_COLUMNS = (
    "user_id, item_id, rating, fit, bust_size, weight, rented_for, review_text, body_type, review_summary, "
    "category, height, size, age, review_date"
)
_ANY_NULL = " OR ".join(f"{c.strip()} IS NULL" for c in _COLUMNS.split(","))

GARMENT_REVIEWS_COMPLETE = f"SELECT {_COLUMNS} FROM garment_ratings WHERE NOT ({_ANY_NULL})"

GARMENT_RATINGS_CAST_ALL = f"""
SELECT {lenient_int('user_id')} AS user_id, {lenient_int('item_id')} AS item_id, {lenient_int('rating')} AS rating
FROM garment_ratings
"""

GARMENT_RATINGS_LOAD = f"""
SELECT {lenient_int('user_id')} AS user_id, {lenient_int('item_id')} AS item_id, {lenient_int('rating')} AS rating
FROM garment_ratings WHERE NOT ({_ANY_NULL})
"""

GARMENT_RATING_REJECTS = f"""
SELECT user_id, item_id, rating,
       CASE WHEN {_ANY_NULL} THEN 'incomplete'
            WHEN ({lenient_int('user_id')}) IS NULL THEN 'bad_user_id'
            WHEN ({lenient_int('item_id')}) IS NULL THEN 'bad_item_id'
            ELSE 'bad_rating' END AS reason
FROM garment_ratings
WHERE ({_ANY_NULL}) OR ({lenient_int('user_id')}) IS NULL OR ({lenient_int('item_id')}) IS NULL
   OR ({lenient_int('rating')}) IS NULL
"""

GARMENT_RATINGS_SPLIT = f"""
SELECT user_id, item_id, rating,
       ('0x' || substr(md5('42:' || user_id || ':' || item_id), 1, 8))::BIGINT % 100 < 80 AS is_train
FROM ({GARMENT_RATINGS_LOAD}) t
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
"""

# Held-out rows the evaluation can score: their user and item both occur in training. The predictions are
# learned, so only the row set and the true ratings are stated here.
GARMENT_SCORABLE_HOLDOUT = f"""
WITH s AS ({GARMENT_RATINGS_SPLIT})
SELECT user_id, item_id, rating FROM s
WHERE NOT is_train
  AND user_id IN (SELECT user_id FROM s WHERE is_train) AND item_id IN (SELECT item_id FROM s WHERE is_train)
"""

GARMENT_COLD_START = f"""
WITH s AS ({GARMENT_RATINGS_SPLIT}),
t AS (SELECT * FROM s WHERE is_train)
SELECT rating, count(*)::BIGINT AS held_out,
       count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM t) OR item_id NOT IN (SELECT item_id FROM t))::BIGINT
         AS cold_start
FROM s WHERE NOT is_train GROUP BY rating
"""

# Loved held-out pairs, and how many are among the ten most rated garments that their renter has not rated yet.
GARMENT_POPULAR_LIST_HITS = f"""
WITH s AS ({GARMENT_RATINGS_SPLIT}),
t AS (SELECT * FROM s WHERE is_train),
loved AS (
  SELECT DISTINCT user_id, item_id FROM s
  WHERE NOT is_train AND rating = 10 AND user_id IN (SELECT user_id FROM t) AND item_id IN (SELECT item_id FROM t)
),
popular AS (SELECT item_id, count(*) AS ratings FROM t GROUP BY item_id),
lists AS (
  SELECT u.user_id, p.item_id FROM (SELECT DISTINCT user_id FROM loved) u, popular p
  WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.user_id = u.user_id AND t.item_id = p.item_id)
  QUALIFY row_number() OVER (PARTITION BY u.user_id ORDER BY p.ratings DESC, p.item_id) <= 10
)
SELECT count(DISTINCT user_id)::BIGINT AS users, count(*)::BIGINT AS loved_pairs,
       (SELECT count(*) FROM loved JOIN lists USING (user_id, item_id))::BIGINT AS popular_hits
FROM loved
"""
