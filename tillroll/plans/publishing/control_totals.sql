SELECT 'sales_clean' AS name, count(*) AS row_count, coalesce(sum(cents), 0) / 100 AS control_total
FROM {sales_in_cents}
UNION ALL SELECT 'cancellations', count(*), coalesce(sum(quantity), 0) FROM {cancelled_lines}
UNION ALL SELECT 'monthly_revenue', count(*), coalesce(round(sum(total_revenue), 2), 0) FROM {monthly_revenue}
UNION ALL SELECT 'revenue_by_country', count(*), coalesce(round(sum(total_revenue), 2), 0) FROM {revenue_by_country}
UNION ALL SELECT 'top_products', count(*), coalesce(round(sum(total_revenue), 2), 0) FROM {top_products}
UNION ALL SELECT 'customer_segments', count(*), coalesce(round(sum(monetary), 2), 0) FROM {customer_segments}
UNION ALL SELECT 'conversion_funnel', count(*), sum(count) FROM {conversion_funnel}
UNION ALL SELECT 'cleaning_log', count(*), sum(rows_removed) FROM {cleaning_log}
