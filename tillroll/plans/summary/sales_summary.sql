WITH best_product AS (FROM {report_top_products} WHERE position = 1)
SELECT
    raw_rows, clean_rows, cancelled_rows, clean_pct,
    total_revenue, total_orders, avg_order_value, cancellation_rate,
    total_customers, repeat_customers, repeat_rate,
    (SELECT month_name FROM {monthly_revenue} ORDER BY total_revenue DESC, year, month LIMIT 1) AS best_month,
    (SELECT country FROM {report_top_countries} WHERE position = 1) AS top_country,
    (SELECT description FROM best_product) AS top_product,
    (SELECT total_revenue FROM best_product) AS top_product_revenue
FROM {row_retention}
POSITIONAL JOIN {order_value}
POSITIONAL JOIN {cancellation_rate}
POSITIONAL JOIN {repeat_customer_rate}
