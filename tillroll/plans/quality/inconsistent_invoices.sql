SELECT
    invoice_no,
    count(DISTINCT customer_id) AS customers,
    count(DISTINCT country) AS countries,
    min(invoice_date) AS first_date,
    max(invoice_date) AS last_date,
    count(*) AS line_count,
    sum(cents) / 100 AS order_value
FROM {sales_in_cents}
WHERE invoice_no IS NOT NULL
GROUP BY invoice_no
HAVING customers > 1 OR countries > 1 OR last_date > first_date
