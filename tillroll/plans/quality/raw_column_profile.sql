WITH typed AS {typed_cells},
names AS (
    SELECT [
        'invoice_no', 'stock_code', 'description', 'quantity', 'invoice_date', 'unit_price', 'customer_id', 'country'
    ]
),
cells AS (
    SELECT
        unnest((FROM names)) AS column_name,
        unnest([
            arrived.invoice_no, arrived.stock_code, arrived.description, arrived.quantity,
            arrived.invoice_date, arrived.unit_price, arrived.customer_id, arrived.country
        ]) AS cell,
        unnest([
            false, false, false, quantity IS NULL, invoice_date IS NULL, unit_price IS NULL, false, false
        ]) AS failed
    FROM typed
),
counted AS (
    SELECT column_name, cell, failed, count(*) AS n FROM cells WHERE cell NOT IN {missing_texts} GROUP BY ALL
)
SELECT
    column_name,
    (SELECT count(*) FROM typed) AS row_count,
    ((SELECT count(*) FROM typed) - coalesce(sum(n), 0))::BIGINT AS missing,
    coalesce(sum(n) FILTER (regexp_full_match(cell, '[\t-\r\x85\pZ]*')), 0)::BIGINT AS blank,
    coalesce(sum(n) FILTER (failed), 0)::BIGINT AS unreadable,
    count(cell) AS distinct_values,
    max(length(cell))::INT AS max_length,
    first(cell ORDER BY n DESC, cell) AS top_value,
    max(n) AS top_count
FROM (SELECT unnest((FROM names)) AS column_name) LEFT JOIN counted USING (column_name)
GROUP BY column_name
