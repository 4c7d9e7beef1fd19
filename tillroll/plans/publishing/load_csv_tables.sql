-- Each row of each table as the list of its cells in text form.
WITH cells AS (
    SELECT 'sales_raw' AS table_name, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM {raw}
    UNION ALL SELECT 'sales_clean', [UNPACK(COLUMNS(*)::VARCHAR)] FROM {clean_sales}
    UNION ALL SELECT 'cancellations', [UNPACK(COLUMNS(*)::VARCHAR)] FROM {cancelled_lines}
    UNION ALL SELECT 'monthly_revenue', [UNPACK(COLUMNS(*)::VARCHAR)] FROM {monthly_revenue}
    UNION ALL SELECT 'revenue_by_country', [UNPACK(COLUMNS(*)::VARCHAR)] FROM {revenue_by_country}
    UNION ALL SELECT 'top_products', [UNPACK(COLUMNS(*)::VARCHAR)] FROM {top_products}
    UNION ALL SELECT 'customer_segments', [UNPACK(COLUMNS(*)::VARCHAR)] FROM {customer_segments}
    UNION ALL SELECT 'conversion_funnel', [UNPACK(COLUMNS(*)::VARCHAR)] FROM {conversion_funnel}
    UNION ALL SELECT 'cleaning_log', [UNPACK(COLUMNS(*)::VARCHAR)] FROM {cleaning_log}
),
widths (table_name, column_count) AS (
    VALUES ('sales_raw', 8), ('sales_clean', 15), ('cancellations', 13), ('monthly_revenue', 6),
        ('revenue_by_country', 5), ('top_products', 5), ('customer_segments', 9), ('conversion_funnel', 3),
        ('cleaning_log', 3)
)
SELECT
    table_name,
    count(cells) AS row_count,
    column_count,
    coalesce(sum(len([cell FOR cell IN cells IF coalesce(cell, '') = ''])), 0)::BIGINT AS empty_cells
FROM widths LEFT JOIN cells USING (table_name)
GROUP BY table_name, column_count
