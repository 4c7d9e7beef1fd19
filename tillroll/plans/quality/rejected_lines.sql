SELECT
    unnest(arrived),
    CASE
        WHEN typed.invoice_date IS NULL THEN '1-date-parse'
        WHEN coalesce(typed.unit_price, 0) <= 0 THEN '4-bad-prices'
        ELSE '5-bad-quantity'
    END AS step
FROM {typed_cells} AS typed
WHERE typed.invoice_date IS NULL
    OR (coalesce(typed.invoice_no, '') NOT LIKE 'C%'
        AND NOT coalesce(typed.unit_price > 0 AND typed.quantity > 0, false))
