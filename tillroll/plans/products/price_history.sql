WITH paid AS (
    SELECT stock_code, invoice_date::DATE AS sold_on, unit_price, count(*) AS lines
    FROM {sales_in_cents}
    WHERE account IS NOT NULL AND stock_code IS NOT NULL
    GROUP BY ALL
),
daily AS (FROM paid QUALIFY row_number() OVER (PARTITION BY stock_code, sold_on ORDER BY lines DESC, unit_price) = 1),
runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY stock_code ORDER BY sold_on)
            - row_number() OVER (PARTITION BY stock_code, unit_price ORDER BY sold_on) AS run
    FROM daily
)
SELECT
    stock_code,
    min(sold_on) AS valid_from,
    lead(min(sold_on)) OVER (PARTITION BY stock_code ORDER BY min(sold_on)) AS valid_to,
    unit_price,
    count(*) AS selling_days
FROM runs
GROUP BY stock_code, unit_price, run
