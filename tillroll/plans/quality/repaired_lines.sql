SELECT unnest(arrived)
FROM {typed_cells:respelt_rejects} AS typed
WHERE typed.invoice_date IS NOT NULL AND (typed.invoice_no LIKE 'C%' OR (typed.unit_price > 0 AND typed.quantity > 0))
