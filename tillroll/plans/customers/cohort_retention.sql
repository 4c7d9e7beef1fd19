WITH sales AS (
    SELECT account, cents, invoice_date, min(make_date(year, month, 1)) OVER (PARTITION BY account) AS cohort_month
    FROM {sales_in_cents}
),
registered AS (
    SELECT *, date_diff('month', cohort_month, invoice_date) AS months_since FROM sales WHERE account IS NOT NULL
),
grid AS (
    SELECT
        cohort_month,
        count(DISTINCT account) AS cohort_size,
        unnest(generate_series(date_diff('month', cohort_month, (SELECT max(invoice_date) FROM sales))))::INT
            AS months_since
    FROM registered
    GROUP BY cohort_month
)
SELECT
    cohort_month,
    months_since,
    cohort_size,
    count(DISTINCT account) AS active_customers,
    coalesce(sum(cents), 0) / 100 AS total_revenue,
    100 * active_customers / cohort_size AS retention_pct
FROM grid LEFT JOIN registered USING (cohort_month, months_since)
GROUP BY cohort_month, months_since, cohort_size
