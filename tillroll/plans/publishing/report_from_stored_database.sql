WITH figures (report, position, label, numbers) AS (
    SELECT 'report_headline_kpis', 1, NULL, MAP {
        'total_revenue': total_revenue, 'total_orders': total_orders,
        'total_customers': total_customers, 'avg_order_value': avg_order_value
    } FROM {report_headline_kpis}
    UNION ALL
    SELECT 'report_monthly_trend', position, month_name, MAP {
        'year': year, 'month': month, 'total_revenue': total_revenue, 'orders': orders, 'items_sold': items_sold
    } FROM {report_monthly_trend}
    UNION ALL
    SELECT 'report_top_countries', position, country, MAP {
        'total_revenue': total_revenue, 'orders': orders, 'customers': customers
    } FROM {report_top_countries}
    UNION ALL
    SELECT 'report_top_products', position, description, MAP {
        'total_revenue': total_revenue, 'units_sold': units_sold, 'times_ordered': times_ordered
    } FROM {report_top_products}
    UNION ALL
    SELECT 'report_segment_breakdown', position, segment, MAP {
        'customers': customers, 'pct_of_customers': pct_of_customers, 'avg_spend': avg_spend
    } FROM {report_segment_breakdown}
    UNION ALL
    SELECT 'report_funnel', position, stage, MAP {'count': count, 'pct_of_top': pct_of_top} FROM {report_funnel}
    UNION ALL
    SELECT 'report_cancellations_by_country', position, country, MAP {'cancellation_rows': cancellation_rows}
    FROM {report_cancellations_by_country}
    UNION ALL
    SELECT 'report_cleaning_audit', position, step, MAP {'rows_removed': rows_removed} FROM {report_cleaning_audit}
)
SELECT report, position, label, unnest(map_keys(numbers)) AS measure, unnest(map_values(numbers))::DOUBLE AS value
FROM figures
