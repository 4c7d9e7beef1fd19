WITH everything AS (
    SELECT
        arrived.delivery_id,
        (invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country) AS line,
        floor(date_diff('microsecond', invoice_date, arrived.received_at) / 60000000)::BIGINT AS delay
    FROM {typed_cells:history_and_deliveries}
)
SELECT
    delivery_id,
    count(*) AS row_count,
    count(*) FILTER (delay IS NULL) AS bad_dates,
    count(*) FILTER (delay IS NOT NULL AND copy = 1) AS new_rows,
    count(*) FILTER (delay IS NOT NULL AND copy > 1) AS repeated_rows,
    count(*) FILTER (delay >= 1440) AS late_rows,
    max(delay) AS max_delay_minutes
FROM (SELECT *, row_number() OVER (PARTITION BY line ORDER BY delivery_id NULLS FIRST) AS copy FROM everything)
WHERE delivery_id IS NOT NULL
GROUP BY delivery_id
