WITH sales AS {sales_in_cents}
SELECT
    account AS customer_id,
    date_diff('minute', max(invoice_date), (SELECT max(invoice_date) + INTERVAL 1 DAY FROM sales)) // 1440 AS recency,
    count(DISTINCT invoice_no) AS frequency,
    sum(cents) / 100 AS monetary
FROM sales
WHERE account IS NOT NULL
GROUP BY account
