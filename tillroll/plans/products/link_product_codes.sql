WITH RECURSIVE uses AS (
    SELECT
        stock_code,
        nullif(upper(replace(regexp_replace(trim(description, ' '), ' +', ' ', 'g'), 'ß', 'SS')), '') AS wording,
        sum(cents) AS cents
    FROM {sales_in_cents}
    WHERE stock_code IS NOT NULL
    GROUP BY ALL
),
links AS (SELECT DISTINCT a.stock_code AS code, b.stock_code AS other FROM uses AS a JOIN uses AS b USING (wording)),
reach (stock_code, code) AS (
    SELECT stock_code, stock_code FROM uses
    UNION
    SELECT stock_code, other FROM reach JOIN links USING (code)
)
SELECT
    stock_code,
    product_code,
    count(*) OVER (PARTITION BY product_code) AS codes,
    sum(cents) OVER (PARTITION BY product_code) / 100 AS product_revenue
FROM (SELECT stock_code, min(code) AS product_code FROM reach GROUP BY ALL)
JOIN (SELECT stock_code, sum(cents) AS cents FROM uses GROUP BY ALL) USING (stock_code)
