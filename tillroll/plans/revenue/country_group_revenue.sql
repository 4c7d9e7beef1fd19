SELECT
    country_group,
    count(DISTINCT country) AS countries,
    sum(cents) / 100 AS total_revenue,
    count(DISTINCT invoice_no) AS orders,
    count(DISTINCT customer_id) AS customers,
    100 * sum(cents) / nullif(sum(sum(cents)) OVER (), 0) AS revenue_pct
FROM {sales_in_cents} JOIN {revenue_by_country} USING (country)
GROUP BY country_group
