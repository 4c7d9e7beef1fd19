SELECT
    row_number() OVER (ORDER BY year, month)::INT AS position,
    month_name, year, month, total_revenue, orders, items_sold
FROM {monthly_revenue}
ORDER BY position
