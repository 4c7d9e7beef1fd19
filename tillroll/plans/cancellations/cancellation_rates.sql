WITH lines AS (
    SELECT country, year, month, invoice_no AS sale, NULL AS cancellation FROM {sales_in_cents}
    UNION ALL
    SELECT country, year, month, NULL, invoice_no FROM {cancelled_lines}
)
SELECT
    ['country_month', 'country', 'month', 'total'][1 + grouping(country, month_start)] AS grain,
    country,
    month_start,
    count(DISTINCT sale) AS orders,
    count(DISTINCT cancellation) AS cancelled_invoices,
    (2000 * cancelled_invoices + orders + cancelled_invoices) // nullif(2 * (orders + cancelled_invoices), 0) / 10
        AS cancellation_rate
FROM (SELECT * REPLACE (coalesce(country, '') AS country), make_date(year, month, 1) AS month_start FROM lines)
GROUP BY CUBE (country, month_start)
HAVING count(*) > 0
