"""Reference SQL (DuckDB dialect) for the market-basket jobs, over the raw ``invoice_lines`` and
``probe_baskets`` tables.

Itemsets are counted level by level with self-joins on the invoice (Apriori), and completions test every
rule against every basket with ``list_has_all``: slow, obviously correct statements that the test suite
compares with the Spark jobs.
"""

# Largest itemset size the level-wise statements enumerate; the test tables stay well below it.
MAX_ITEMSET_SIZE = 6


def _itemsets(min_support: float, max_size: int = MAX_ITEMSET_SIZE) -> str:
    """WITH-clauses ending in ``itemsets(items, freq)`` and ``nb(n)`` for one minimum support."""
    parts = [
        "lines AS (SELECT DISTINCT invoice_no, stock_code AS i1 FROM invoice_lines WHERE stock_code IS NOT NULL)",
        "nb AS (SELECT count(DISTINCT invoice_no) AS n FROM invoice_lines)",
        f"mc AS (SELECT CAST(ceil(CAST({min_support!r} AS DOUBLE) * n) AS BIGINT) AS m FROM nb)",
        "c1 AS (SELECT i1, count(*) AS freq FROM lines GROUP BY i1 HAVING count(*) >= (SELECT m FROM mc))",
        "t1 AS (SELECT invoice_no, i1 FROM lines WHERE i1 IN (SELECT i1 FROM c1))",
    ]
    for k in range(2, max_size + 1):
        prev = ", ".join(f"i{j}" for j in range(1, k))
        cols = ", ".join(f"t.i{j}" for j in range(1, k))
        parts.append(
            f"t{k} AS (SELECT t.invoice_no, {cols}, b.i1 AS i{k} FROM t{k - 1} t "
            f"JOIN c{k - 1} USING ({prev}) JOIN t1 b ON b.invoice_no = t.invoice_no AND t.i{k - 1} < b.i1)"
        )
        allc = ", ".join(f"i{j}" for j in range(1, k + 1))
        parts.append(
            f"c{k} AS (SELECT {allc}, count(*) AS freq FROM t{k} GROUP BY {allc} HAVING count(*) >= (SELECT m FROM mc))"
        )
    unions = " UNION ALL ".join(
        f"SELECT [{', '.join(f'i{j}' for j in range(1, k + 1))}] AS items, freq FROM c{k}" for k in range(1, max_size + 1)
    )
    parts.append(f"itemsets AS ({unions})")
    return ",\n".join(parts)


def _rules(min_support: float, min_confidence: float) -> str:
    """WITH-clauses ending in ``rules(antecedent, consequent, confidence, lift, support, freq)``."""
    return (
        _itemsets(min_support)
        + """,
cand AS (SELECT items AS whole, freq AS freq_rule, unnest(items) AS consequent FROM itemsets WHERE len(items) >= 2),
cand2 AS (SELECT list_filter(whole, lambda x: x <> consequent) AS antecedent, consequent, freq_rule FROM cand),
rules AS (
  SELECT c.antecedent, c.consequent,
         c.freq_rule / a.freq AS confidence,
         (c.freq_rule / a.freq) / (s.freq / (SELECT CAST(n AS DOUBLE) FROM nb)) AS lift,
         c.freq_rule / (SELECT CAST(n AS DOUBLE) FROM nb) AS support,
         c.freq_rule AS freq
  FROM cand2 c JOIN itemsets a ON a.items = c.antecedent JOIN itemsets s ON s.items = [c.consequent]
"""
        + f"  WHERE c.freq_rule / a.freq >= {min_confidence!r})"
    )


BASKETS = """
SELECT invoice_no,
       coalesce(list_sort(array_agg(DISTINCT stock_code) FILTER (WHERE stock_code IS NOT NULL)), []) AS items
FROM invoice_lines GROUP BY invoice_no
"""

INVOICE_BASKETS = BASKETS

STOCK_CODE_DESCRIPTIONS = "SELECT DISTINCT stock_code, description FROM invoice_lines"

FREQUENT_ITEMSETS = "WITH " + _itemsets(0.01) + "\nSELECT items, CAST(freq AS BIGINT) AS freq FROM itemsets"

ASSOCIATION_RULES = (
    "WITH " + _rules(0.025, 0.025) + "\nSELECT antecedent, consequent, confidence, lift, support FROM rules"
)


def _completion(baskets_sql: str, id_col: str) -> str:
    """Every rule whose antecedent the basket holds, consequents it lacks, sorted; ``[]`` when none."""
    return (
        "WITH " + _rules(0.025, 0.025) + f""",
bk AS ({baskets_sql}),
hit AS (
  SELECT b.{id_col}, r.consequent FROM bk b JOIN rules r
    ON b.items IS NOT NULL AND list_has_all(b.items, r.antecedent) AND NOT list_contains(b.items, r.consequent)
),
pred AS (SELECT {id_col}, list_sort(array_agg(DISTINCT consequent)) AS prediction FROM hit GROUP BY {id_col})
SELECT b.{id_col}, coalesce(p.prediction, []) AS prediction FROM bk b LEFT JOIN pred p USING ({id_col})"""
    )


BASKET_COMPLETION = _completion(BASKETS, "invoice_no")

PROBE_BASKET_SUGGESTIONS = _completion("SELECT basket_id, items FROM probe_baskets", "basket_id")

PROBE_SUGGESTION_TEXT = f"""
SELECT basket_id, array_to_string(list_sort(prediction), ', ') AS suggestion
FROM ({PROBE_BASKET_SUGGESTIONS}) s
"""

BOUGHT_TOGETHER = f"""
SELECT s.basket_id, c.stock_code, c.description
FROM (SELECT basket_id, unnest(prediction) AS stock_code FROM ({PROBE_BASKET_SUGGESTIONS}) p) s
JOIN (SELECT DISTINCT stock_code, description FROM invoice_lines) c USING (stock_code)
"""

PREDICTED_ITEM_DESCRIPTIONS = f"""
SELECT s.invoice_no, c.stock_code, c.description
FROM (SELECT invoice_no, unnest(prediction) AS stock_code FROM ({BASKET_COMPLETION}) p) s
JOIN (SELECT DISTINCT stock_code, description FROM invoice_lines) c USING (stock_code)
"""

SUPPORT_THRESHOLD_SWEEP = (
    "WITH "
    + _rules(0.01, 0.01)
    + """,
grid AS (SELECT s, CAST(ceil(s * (SELECT n FROM nb)) AS BIGINT) AS m FROM (VALUES (0.5::DOUBLE), (0.05::DOUBLE),
         (0.025::DOUBLE), (0.01::DOUBLE)) g(s))
SELECT g.s AS min_support,
       (SELECT count(*) FROM itemsets i WHERE i.freq >= g.m)::BIGINT AS itemsets,
       (SELECT count(*) FROM rules r WHERE r.freq >= g.m AND r.confidence >= g.s)::BIGINT AS rules
FROM grid g
"""
)

PROBE_CODE_LINES = """
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
FROM invoice_lines
WHERE stock_code IN (SELECT DISTINCT c FROM (SELECT unnest(items) AS c FROM probe_baskets) WHERE c IS NOT NULL)
"""


def _covered(s: float) -> str:
    """Baskets completed with at least one code by the rules at support = confidence = ``s``."""
    return (
        "WITH " + _rules(s, s) + f""",
bk AS ({BASKETS})
SELECT CAST({s!r} AS DOUBLE) AS min_support, count(DISTINCT b.invoice_no)::BIGINT AS covered
FROM bk b JOIN rules r ON list_has_all(b.items, r.antecedent) AND NOT list_contains(b.items, r.consequent)"""
    )


RULE_COVERAGE = (
    "WITH c AS ("
    + " UNION ALL ".join(f"SELECT * FROM ({_covered(s)})" for s in (0.5, 0.05, 0.025, 0.01))
    + "), n AS (SELECT count(DISTINCT invoice_no)::BIGINT AS baskets FROM invoice_lines)\n"
    "SELECT min_support, covered, baskets, covered / CAST(baskets AS DOUBLE) AS share FROM c, n"
)

RULE_BACKTEST = """
WITH dated AS (SELECT invoice_no, min(invoice_date) >= TIMESTAMP '2024-09-01' AS later FROM invoice_lines GROUP BY 1),
held AS (SELECT DISTINCT invoice_no, stock_code AS code, later FROM invoice_lines JOIN dated USING (invoice_no)
         WHERE stock_code IS NOT NULL),
single AS (SELECT code, count(*) FILTER (NOT later) AS train, count(*) FILTER (later) AS test FROM held GROUP BY 1),
pair AS (
    SELECT a.code AS x, b.code AS y, count(*) FILTER (NOT a.later) AS train, count(*) FILTER (a.later) AS test
    FROM held a JOIN held b ON a.invoice_no = b.invoice_no AND a.code <> b.code GROUP BY 1, 2
)
SELECT x, y, pair.train / single.train, single.test, pair.test,
       CASE WHEN single.test > 0 THEN pair.test / single.test END
FROM pair JOIN single ON code = x
WHERE pair.train * 1000 >= 25 * (SELECT count(*) FROM dated WHERE NOT later)
"""
