SELECT
    country,
    sum(cents) / 100 AS total_revenue,
    count(DISTINCT invoice_no) AS orders,
    count(DISTINCT customer_id) AS customers,
    if(row_number() OVER (ORDER BY sum(cents) DESC, country) <= 10, country, 'Other') AS country_group
FROM {sales_in_cents}
WHERE country IS NOT NULL
GROUP BY country
