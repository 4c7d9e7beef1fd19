SELECT
    year,
    month,
    coalesce(charge_kind, 'merchandise') AS kind,
    count(*) AS line_count,
    count(DISTINCT invoice_no) AS orders,
    sum(cents) / 100 AS total_revenue,
    100 * sum(cents) / nullif(sum(sum(cents)) OVER (PARTITION BY year, month), 0) AS pct_of_month
FROM {sales_in_cents} LEFT JOIN charge_codes USING (stock_code)
GROUP BY year, month, kind
