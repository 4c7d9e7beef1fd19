WITH week AS (
    SELECT dayname(moment) AS day_of_week, hour(moment)::INT AS hour
    FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-08', INTERVAL 1 HOUR) AS hours (moment)
)
SELECT
    day_of_week,
    hour,
    count(cents) AS line_count,
    count(DISTINCT invoice_no) AS orders,
    coalesce(sum(cents), 0) / 100 AS total_revenue
FROM week LEFT JOIN {sales_in_cents} USING (day_of_week, hour)
GROUP BY ALL
