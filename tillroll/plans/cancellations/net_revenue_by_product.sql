WITH sold AS (SELECT stock_code, sum(quantity) AS units, sum(cents) AS cents FROM {sales_in_cents} GROUP BY ALL),
refunded AS (
    SELECT stock_code, sum(-quantity) AS units, sum(round_even(-quantity * unit_price * 100, 0)::BIGINT) AS cents
    FROM {cancelled_lines}
    WHERE quantity < 0 AND unit_price > 0
    GROUP BY ALL
)
SELECT
    stock_code,
    coalesce(sold.units, 0) AS units_sold,
    coalesce(sold.cents, 0) / 100 AS gross_revenue,
    coalesce(refunded.units, 0) AS units_cancelled,
    coalesce(refunded.cents, 0) / 100 AS cancelled_value,
    (coalesce(sold.cents, 0) - coalesce(refunded.cents, 0)) / 100 AS net_revenue,
    100 * units_cancelled / sold.units AS cancelled_units_pct
FROM sold FULL JOIN refunded USING (stock_code)
WHERE stock_code IS NOT NULL
