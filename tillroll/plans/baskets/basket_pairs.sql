WITH entries AS (SELECT DISTINCT invoice_no, stock_code FROM {merchandise_sales} WHERE invoice_no IS NOT NULL),
counted AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY stock_code) AS holding,
        (SELECT count(DISTINCT invoice_no) FROM entries) AS total
    FROM entries
)
SELECT
    a.stock_code AS code_a,
    b.stock_code AS code_b,
    count(*) AS baskets,
    baskets / a.total AS support,
    baskets / a.holding AS confidence_a_to_b,
    baskets / b.holding AS confidence_b_to_a,
    baskets * a.total / (a.holding * b.holding) AS lift
FROM counted AS a JOIN counted AS b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
GROUP BY a.stock_code, b.stock_code, a.holding, b.holding, a.total
HAVING baskets >= 5 AND baskets * 1000 >= a.total
