SELECT * FROM {clean_sales:delivered_lines}
