WITH lines_before AS (SELECT year, month, count(*) AS had FROM {sales_in_cents} GROUP BY ALL),
lines_after AS (SELECT year, month, count(*) AS has FROM {sales_in_cents:history_and_deliveries} GROUP BY ALL)
SELECT
    * EXCLUDE (had, has),
    has - coalesce(had, 0) AS added_lines,
    CASE WHEN had IS NULL THEN 'new' WHEN has > had THEN 'updated' ELSE 'unchanged' END AS status
FROM {monthly_revenue:history_and_deliveries}
JOIN lines_after USING (year, month)
LEFT JOIN lines_before USING (year, month)
