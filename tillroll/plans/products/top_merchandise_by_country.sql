SELECT
    country,
    row_number() OVER (PARTITION BY country ORDER BY sum(cents) DESC, stock_code, description)::INT AS position,
    stock_code,
    description,
    sum(cents) / 100 AS total_revenue,
    sum(quantity) AS units_sold,
    count(DISTINCT invoice_no) AS times_ordered
FROM {merchandise_sales}
WHERE country IS NOT NULL AND description IS NOT NULL
GROUP BY country, stock_code, description
QUALIFY position <= 20
