WITH cancelled AS (SELECT *, row_number() OVER () AS line FROM {cancelled_lines})
SELECT
    cancelled.invoice_no,
    cancelled.stock_code,
    cancelled.customer_id,
    cancelled.invoice_date,
    cancelled.quantity,
    sale.invoice_no AS sale_invoice_no,
    sale.invoice_date AS sale_date,
    date_diff('minute', sale.invoice_date, cancelled.invoice_date) AS minutes_to_cancel
FROM cancelled
LEFT JOIN (FROM {sales_in_cents} WHERE invoice_no IS NOT NULL) AS sale
    ON sale.account = cancelled.customer_id
    AND sale.stock_code = cancelled.stock_code
    AND sale.invoice_date <= cancelled.invoice_date
QUALIFY row_number() OVER (PARTITION BY line ORDER BY sale.invoice_date DESC, sale.invoice_no DESC) = 1
