SELECT row_number() OVER (ORDER BY cancellation_rows DESC, country)::INT AS position, *
FROM (SELECT coalesce(country, '') AS country, count(*) AS cancellation_rows FROM {cancelled_lines} GROUP BY 1)
ORDER BY position
LIMIT 10
