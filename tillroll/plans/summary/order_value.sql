SELECT
    coalesce(sum(cents), 0) / 100 AS total_revenue,
    count(DISTINCT invoice_no) AS total_orders,
    count(DISTINCT invoice_no) FILTER (cents > 0) AS paid_orders,
    (2 * sum(cents) FILTER (invoice_no IS NOT NULL) + total_orders) // nullif(2 * total_orders, 0) / 100
        AS avg_order_value
FROM {sales_in_cents}
