WITH lines AS (
    SELECT invoice_date, country, cents, quantity, invoice_no FROM {sales_in_cents:delivered_lines}
    UNION ALL BY NAME
    SELECT invoice_date, country, invoice_no AS cancellation FROM {cancelled_lines:delivered_lines}
)
SELECT
    invoice_date::DATE AS sale_date,
    coalesce(country, '') AS country,
    coalesce(sum(cents), 0) / 100 AS total_revenue,
    coalesce(sum(quantity), 0) AS items_sold,
    count(DISTINCT invoice_no) AS orders,
    count(cancellation) AS cancellation_rows
FROM lines
GROUP BY 1, 2
