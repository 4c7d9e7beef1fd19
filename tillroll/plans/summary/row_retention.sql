SELECT *, (2000 * clean_rows + raw_rows) // nullif(2 * raw_rows, 0) / 10 AS clean_pct
FROM (
    SELECT
        (SELECT count(*) FROM {raw}) AS raw_rows,
        (SELECT count(*) FROM {sales_in_cents}) AS clean_rows,
        (SELECT count(*) FROM {cancelled_lines}) AS cancelled_rows
)
