SELECT
    window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY sum(cents) DESC, stock_code)::INT AS position,
    stock_code,
    sum(cents) / 100 AS total_revenue,
    sum(quantity) AS units_sold
FROM (SELECT *, invoice_date::DATE - unnest(range(7))::INT AS window_start FROM {merchandise_sales:delivered_lines})
GROUP BY window_start, stock_code
QUALIFY position <= 20
