SELECT
    *,
    (2000 * cancelled_invoices + orders + cancelled_invoices) // nullif(2 * (orders + cancelled_invoices), 0) / 10
        AS cancellation_rate
FROM (
    SELECT
        (SELECT count(DISTINCT invoice_no) FROM {sales_in_cents}) AS orders,
        (SELECT count(DISTINCT invoice_no) FROM {cancelled_lines}) AS cancelled_invoices
)
