WITH firsts AS (
    SELECT * EXCLUDE (arrived), first(arrived.delivery_id ORDER BY arrived.delivery_id NULLS FIRST) AS first_delivery_id
    FROM {typed_cells:history_and_deliveries}
    WHERE invoice_date IS NOT NULL AND coalesce(invoice_no, '') NOT LIKE 'C%' AND unit_price > 0 AND quantity > 0
    GROUP BY ALL
)
SELECT
    * EXCLUDE (guest, first_delivery_id) REPLACE (if(guest, 'GUEST', customer_id) AS customer_id),
    year(invoice_date)::INT AS year,
    month(invoice_date)::INT AS month,
    strftime(invoice_date, '%b %Y') AS month_name,
    dayname(invoice_date) AS day_of_week,
    hour(invoice_date)::INT AS hour,
    if(guest, 'Guest', 'Registered') AS customer_type,
    round_even(quantity * unit_price * 100, 0) / 100 AS revenue,
    first_delivery_id
FROM (SELECT *, coalesce(regexp_full_match(customer_id, '[\t-\r\x85\pZ]*'), true) AS guest FROM firsts)
