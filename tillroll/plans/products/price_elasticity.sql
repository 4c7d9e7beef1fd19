WITH fits AS (
    SELECT
        stock_code,
        count(*) AS line_count,
        count(DISTINCT unit_price) AS prices,
        regr_slope(ln(quantity), ln(unit_price)) AS elasticity,
        regr_intercept(ln(quantity), ln(unit_price)) AS intercept
    FROM {merchandise_sales}
    WHERE account IS NOT NULL
    GROUP BY stock_code
)
SELECT * REPLACE (
    if(abs(elasticity) < 1e-9, 0, elasticity) AS elasticity,
    if(abs(intercept) < 1e-9, 0, intercept) AS intercept
)
FROM fits
WHERE line_count >= 30 AND prices >= 2
