SELECT
    sum(cents) / 100 AS total_revenue,
    count(DISTINCT invoice_no) AS total_orders,
    count(DISTINCT account) AS total_customers,
    (2 * sum(cents) + total_orders) // nullif(2 * total_orders, 0) / 100 AS avg_order_value
FROM {sales_in_cents}
WHERE account IS NOT NULL
