SELECT 'sales_raw' AS table_name, count(*) AS row_count, NULL::DOUBLE AS control_total FROM {raw}
UNION ALL SELECT * FROM {control_totals}
