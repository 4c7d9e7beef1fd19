WITH sales AS (
    SELECT invoice_date::DATE AS sold_on, invoice_no, account, sum(cents) AS cents FROM {sales_in_cents} GROUP BY ALL
),
calendar AS (SELECT unnest(generate_series(min(sold_on), max(sold_on), INTERVAL 1 DAY))::DATE AS sale_date FROM sales)
SELECT
    sale_date,
    coalesce(sum(cents) FILTER (sold_on = sale_date), 0) / 100 AS total_revenue,
    count(DISTINCT invoice_no) FILTER (sold_on = sale_date) AS orders,
    coalesce(sum(cents) FILTER (sold_on >= sale_date - 6), 0) / 100 AS revenue_7d,
    coalesce(sum(cents), 0) / 100 AS revenue_30d,
    count(DISTINCT account) AS active_customers_30d
FROM calendar LEFT JOIN sales ON sold_on BETWEEN sale_date - 29 AND sale_date
GROUP BY sale_date
