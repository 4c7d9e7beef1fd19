WITH orders AS (
    SELECT
        account AS customer_id,
        invoice_no,
        min(invoice_date) AS ordered_at,
        list_sort(list(DISTINCT (stock_code, quantity, unit_price))) AS content,
        sum(cents) / 100 AS order_value
    FROM {sales_in_cents}
    WHERE account IS NOT NULL AND invoice_no IS NOT NULL
    GROUP BY account, invoice_no
)
SELECT
    customer_id,
    invoice_no,
    lag(invoice_no) OVER alike AS earlier_invoice_no,
    date_diff('minute', lag(ordered_at) OVER alike, ordered_at) AS gap_minutes,
    order_value
FROM orders
WINDOW alike AS (PARTITION BY customer_id, content ORDER BY ordered_at, invoice_no)
QUALIFY gap_minutes <= 1440
