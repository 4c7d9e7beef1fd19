WITH orders AS (
    SELECT invoice_no, count(*) AS line_count, sum(cents)::BIGINT AS cents
    FROM {sales_in_cents}
    WHERE invoice_no IS NOT NULL
    GROUP BY invoice_no
)
SELECT
    invoice_no,
    line_count,
    cents / 100 AS order_value,
    CASE WHEN cents <= edges[1] THEN 1 WHEN cents <= edges[2] THEN 2 WHEN cents <= edges[3] THEN 3 ELSE 4 END
        AS value_score
FROM (SELECT *, (SELECT quantile_cont(cents, [0.25, 0.5, 0.75]) FROM orders) AS edges FROM orders)
