SELECT
    year,
    month,
    month_name,
    sum(cents) / 100 AS total_revenue,
    count(DISTINCT invoice_no) AS orders,
    sum(quantity) AS items_sold
FROM {sales_in_cents}
GROUP BY ALL
