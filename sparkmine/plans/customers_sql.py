"""What the customer jobs return, as DuckDB statements over the same tables."""

CANCELLED_LINE_MATCHES = """
WITH returned AS (
    SELECT invoice_no, customer_id, stock_code, invoice_date, CAST(-sum(quantity) AS BIGINT) AS returned_units
    FROM invoice_lines WHERE invoice_no LIKE 'C%' GROUP BY ALL
)
SELECT r.*, p.no, p.at
FROM returned r LEFT JOIN LATERAL (
    SELECT l.invoice_no AS no, l.invoice_date AS at FROM invoice_lines l
    WHERE l.invoice_no NOT LIKE 'C%' AND l.quantity > 0 AND l.customer_id = r.customer_id
      AND l.stock_code = r.stock_code AND l.invoice_date < r.invoice_date
    ORDER BY l.invoice_date DESC, l.invoice_no DESC LIMIT 1
) p ON true
"""

CUSTOMER_RFM_SCORES = """
WITH figures AS (
    SELECT customer_id, max(invoice_date)::DATE AS last_day, count(DISTINCT invoice_no) AS invoices,
           sum(quantity * unit_price) AS revenue
    FROM invoice_lines WHERE customer_id IS NOT NULL AND invoice_no NOT LIKE 'C%' GROUP BY customer_id
)
SELECT customer_id, (max(last_day) OVER () - last_day)::INT, invoices, revenue,
       (1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // count(*) OVER ())::INT,
       (1 + 5 * (rank() OVER (ORDER BY invoices) - 1) // count(*) OVER ())::INT,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT
FROM figures
"""
