WITH kept AS (SELECT invoice_no FROM {clean_sales} UNION SELECT invoice_no FROM {cancelled_lines}),
numbers AS (
    SELECT regexp_extract(arrived.invoice_no, '\d+')::BIGINT AS number, count(kept.invoice_no) > 0 AS is_kept
    FROM {raw} AS arrived LEFT JOIN kept USING (invoice_no)
    WHERE regexp_full_match(arrived.invoice_no, '[A-Za-z ]*\d{1,18}')
    GROUP BY number
)
SELECT lag(number) OVER (ORDER BY number) + 1 AS first_missing, number - 1 AS last_missing, 'never arrived' AS reason
FROM numbers
QUALIFY first_missing <= last_missing
UNION ALL
SELECT number, number, 'all lines rejected' FROM numbers WHERE NOT is_kept
