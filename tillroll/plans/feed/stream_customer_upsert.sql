SELECT
    account AS customer_id,
    min(invoice_date) AS first_purchase,
    max(invoice_date) AS last_purchase,
    count(DISTINCT invoice_no) AS frequency,
    sum(cents) / 100 AS monetary
FROM {sales_in_cents:history_and_deliveries}
WHERE account IS NOT NULL
GROUP BY account
