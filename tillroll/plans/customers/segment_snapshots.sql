-- The customer segments from the lines up to each of several moments: now, 90 days ago, and each month's last sale.
WITH sales AS (SELECT account, invoice_no, invoice_date, sum(cents) AS cents FROM {sales_in_cents} GROUP BY ALL),
snapshots AS (
    SELECT 'now' AS snapshot, max(invoice_date) AS latest FROM sales
    UNION ALL
    SELECT 'before', max(invoice_date) FROM sales
    WHERE invoice_date <= (SELECT max(invoice_date) - INTERVAL 90 DAY FROM sales)
    UNION ALL
    SELECT 'month', max(invoice_date) FROM sales GROUP BY date_trunc('month', invoice_date)
),
metrics AS (
    SELECT
        snapshot,
        latest,
        account AS customer_id,
        date_diff('minute', max(invoice_date), latest + INTERVAL 1 DAY) // 1440 AS recency,
        count(DISTINCT invoice_no) AS frequency,
        sum(cents) / 100 AS monetary
    FROM snapshots JOIN sales ON invoice_date <= latest
    WHERE account IS NOT NULL
    GROUP BY snapshot, latest, account
),
ranked AS (
    SELECT
        *,
        quantile_cont(recency, [0.25, 0.5, 0.75]) OVER peers AS edges,
        greatest(count(*) OVER peers - 1, 1) AS others,
        row_number() OVER (peers ORDER BY frequency, customer_id) - 1 AS less_frequent,
        row_number() OVER (peers ORDER BY monetary, customer_id) - 1 AS less_spent
    FROM metrics
    WINDOW peers AS (PARTITION BY snapshot, latest)
)
SELECT
    * EXCLUDE (edges, others, less_frequent, less_spent),
    CASE WHEN recency <= edges[1] THEN 4 WHEN recency <= edges[2] THEN 3 WHEN recency <= edges[3] THEN 2 ELSE 1 END
        AS r_score,
    greatest(1, ceil(4 * less_frequent / others))::INT AS f_score,
    greatest(1, ceil(4 * less_spent / others))::INT AS m_score,
    concat(r_score, f_score, m_score) AS rfm_score,
    CASE
        WHEN least(r_score, f_score, m_score) >= 3 THEN 'Champions'
        WHEN r_score >= 3 THEN if(f_score >= 2, 'Loyal Customers', 'Promising')
        ELSE if(r_score = 2 AND f_score >= 2, 'At Risk', 'Lost / Inactive')
    END AS segment
FROM ranked
