WITH members AS (
    SELECT customer_id AS account, segment, count(*) OVER (PARTITION BY segment) AS size FROM {customer_segments}
)
SELECT
    segment,
    row_number() OVER (PARTITION BY segment ORDER BY sum(cents) DESC, stock_code)::INT AS position,
    stock_code,
    sum(cents) / 100 AS total_revenue,
    count(DISTINCT account) AS buyers,
    100 * buyers / size AS buyers_pct
FROM {merchandise_sales} JOIN members USING (account)
GROUP BY segment, size, stock_code
QUALIFY position <= 10
