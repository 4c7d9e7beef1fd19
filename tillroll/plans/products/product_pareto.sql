WITH products AS (
    SELECT stock_code, description, sum(cents) AS cents
    FROM {sales_in_cents}
    WHERE stock_code IS NOT NULL AND description IS NOT NULL
    GROUP BY ALL
)
SELECT
    stock_code,
    description,
    cents / 100 AS total_revenue,
    row_number() OVER best_first AS position,
    sum(cents) OVER best_first / 100 AS cumulative_revenue,
    100 * sum(cents) OVER best_first / nullif(sum(cents) OVER (), 0) AS cumulative_pct,
    100 * (sum(cents) OVER best_first - cents) < 80 * sum(cents) OVER () AS in_top_80
FROM products
WINDOW best_first AS (ORDER BY cents DESC, stock_code, description)
