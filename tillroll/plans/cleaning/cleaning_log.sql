WITH dated AS {parse_invoice_lines},
once AS (SELECT DISTINCT * FROM dated),
active AS (FROM once WHERE coalesce(invoice_no, '') NOT LIKE 'C%'),
sales AS {sales_in_cents},
remaining AS (
    SELECT
        (SELECT count(*) FROM {raw}) AS arrived,
        (SELECT count(*) FROM dated) AS dated,
        (SELECT count(*) FROM once) AS once,
        (SELECT count(*) FROM active) AS active,
        (SELECT count(*) FROM active WHERE unit_price > 0) AS priced,
        (SELECT count(*) FROM sales) AS clean,
        (SELECT count(*) FROM sales WHERE account IS NULL) AS guests
)
SELECT
    '1-date-parse' AS step,
    arrived - dated AS rows_removed,
    'The invoice date is missing or isn''t a real day-first time' AS reason
FROM remaining WHERE arrived > dated
UNION ALL
SELECT '2-duplicates', dated - once, 'Equal in all eight values to a row that was kept' FROM remaining
UNION ALL
SELECT '3-cancellations', once - active, 'Cancellation lines, kept in a table of their own' FROM remaining
UNION ALL
SELECT '4-bad-prices', active - priced, 'The unit price is missing, unreadable or not above zero' FROM remaining
UNION ALL
SELECT '5-bad-quantity', priced - clean, 'The quantity is missing, unreadable or not above zero' FROM remaining
UNION ALL
SELECT '6-guest-customers', 0,
    format('{:,} clean lines name no customer; they stay in the sales under the id GUEST', guests)
FROM remaining
