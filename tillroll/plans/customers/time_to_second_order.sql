WITH sales AS {sales_in_cents},
orders AS (
    SELECT account, min(invoice_date) AS ordered_at
    FROM sales
    WHERE account IS NOT NULL AND invoice_no IS NOT NULL
    GROUP BY account, invoice_no
),
customers AS (
    SELECT
        len(times) > 1 AS came_back,
        date_diff('minute', times[1], coalesce(times[2], (SELECT max(invoice_date) FROM sales))) // 10080
            + came_back::INT AS weeks
    FROM (SELECT list(ordered_at ORDER BY ordered_at) AS times FROM orders GROUP BY account)
),
counts AS (
    SELECT week, count(*) AS waiting, count(*) FILTER (came_back AND weeks = week) AS reordered
    FROM (SELECT unnest(generate_series(min(weeks), max(weeks)))::INT AS week FROM customers WHERE weeks > 0)
    JOIN customers ON weeks >= week
    GROUP BY week
)
SELECT *, 100 * (1 - product(1 - reordered / waiting) OVER (ORDER BY week)) AS reordered_pct FROM counts
