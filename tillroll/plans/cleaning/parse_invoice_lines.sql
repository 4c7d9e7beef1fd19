SELECT
    * EXCLUDE (arrived),
    year(invoice_date)::INT AS year,
    month(invoice_date)::INT AS month,
    strftime(invoice_date, '%b %Y') AS month_name,
    dayname(invoice_date) AS day_of_week,
    hour(invoice_date)::INT AS hour
FROM {typed_cells}
WHERE invoice_date IS NOT NULL
