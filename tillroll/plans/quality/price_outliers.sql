SELECT
    invoice_no,
    stock_code,
    invoice_date,
    quantity,
    unit_price,
    median_price,
    if(unit_price > median_price, 'high', 'low') AS direction
FROM (SELECT *, median(unit_price) OVER (PARTITION BY stock_code) AS median_price FROM {sales_in_cents})
WHERE stock_code IS NOT NULL AND (unit_price > 5 * median_price OR 5 * unit_price < median_price)
