-- A month far below the target file size ends up in a single file.
SELECT
    'sales_clean' AS table_name, year, month,
    count(*) AS row_count, sum(cents) / 100 AS control_total, 1::BIGINT AS data_files
FROM {sales_in_cents:history_and_deliveries}
GROUP BY year, month
UNION ALL
SELECT 'cancellations', year, month, count(*), coalesce(sum(quantity), 0), 1
FROM {cancelled_lines:history_and_deliveries}
GROUP BY year, month
