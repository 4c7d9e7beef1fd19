SELECT
    stock_code,
    description,
    sum(cents) / 100 AS total_revenue,
    sum(quantity) AS units_sold,
    count(DISTINCT invoice_no) AS times_ordered
FROM {sales_in_cents}
WHERE stock_code IS NOT NULL AND description IS NOT NULL
GROUP BY ALL
ORDER BY total_revenue DESC, stock_code, description
LIMIT 20
