WITH sales AS {sales_in_cents},
orders AS (
    SELECT account, min(invoice_date) AS ordered_at
    FROM sales
    WHERE account IS NOT NULL AND invoice_no IS NOT NULL
    GROUP BY account, invoice_no
),
gaps AS (
    SELECT
        *,
        date_diff('minute', lag(ordered_at) OVER (PARTITION BY account ORDER BY ordered_at), ordered_at) / 1440 AS gap
    FROM orders
)
SELECT
    account AS customer_id,
    count(*) AS orders,
    avg(gap) AS mean_gap_days,
    median(gap) AS median_gap_days,
    max(gap) AS max_gap_days,
    date_diff('minute', max(ordered_at), (SELECT max(invoice_date) FROM sales)) / 1440 AS silent_days,
    date_diff('minute', max(ordered_at), (SELECT max(invoice_date) FROM sales)) / 1440 > max(gap) AS overdue
FROM gaps
GROUP BY account
HAVING count(*) >= 2
