SELECT row_number() OVER (ORDER BY total_revenue DESC, stock_code, description)::INT AS position, * EXCLUDE (stock_code)
FROM {top_products}
ORDER BY position
