SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country, count(*) AS copies
FROM {parse_invoice_lines}
GROUP BY ALL
HAVING copies > 1
