WITH cells AS (
    SELECT
        unnest(['customer_id', 'stock_code', 'country']) AS column_name,
        unnest([account, stock_code, country]) AS spelling,
        cents
    FROM {sales_in_cents}
)
SELECT
    column_name,
    spelling,
    first(spelling) OVER (
        PARTITION BY column_name, regexp_replace(lower(regexp_replace(trim(spelling, ' '), ' +', ' ', 'g')), '\.0$', '')
        ORDER BY count(*) DESC, spelling
    ) AS usual_spelling,
    count(*) AS line_count,
    sum(cents) / 100 AS total_revenue
FROM cells
WHERE spelling IS NOT NULL
GROUP BY column_name, spelling
QUALIFY spelling <> usual_spelling
