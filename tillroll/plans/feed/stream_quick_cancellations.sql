SELECT DISTINCT
    sale.customer_id,
    sale.stock_code,
    sale.invoice_no AS sale_invoice_no,
    sale.invoice_date AS sale_date,
    cancelled.invoice_no AS cancel_invoice_no,
    cancelled.invoice_date AS cancel_date
FROM {sales_in_cents:delivered_lines} AS sale
JOIN {cancelled_lines:delivered_lines} AS cancelled
    ON cancelled.customer_id = sale.account
    AND cancelled.stock_code = sale.stock_code
    AND cancelled.invoice_date BETWEEN sale.invoice_date AND sale.invoice_date + INTERVAL 24 HOUR
WHERE sale.invoice_no IS NOT NULL
