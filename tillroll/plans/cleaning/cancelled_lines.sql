SELECT DISTINCT * FROM {parse_invoice_lines} WHERE invoice_no LIKE 'C%'
