SELECT
    stock_code,
    first(description ORDER BY uses DESC, description) FILTER (description IS NOT NULL) AS usual_description,
    first(description ORDER BY invoice_date DESC, description) FILTER (description IS NOT NULL) AS latest_description,
    count(DISTINCT description) AS descriptions,
    min(invoice_date) AS first_sold,
    max(invoice_date) AS last_sold,
    count(*) AS line_count,
    stock_code IN (SELECT stock_code FROM charge_codes) AS is_charge
FROM (SELECT *, count(*) OVER (PARTITION BY stock_code, description) AS uses FROM {sales_in_cents})
WHERE stock_code IS NOT NULL
GROUP BY stock_code
