-- The clean lines with their revenue in whole hundredths, and the customer as account unless a guest.
WITH lines AS (
    SELECT DISTINCT *, coalesce(regexp_full_match(customer_id, '[\t-\r\x85\pZ]*'), true) AS guest
    FROM {parse_invoice_lines}
    WHERE coalesce(invoice_no, '') NOT LIKE 'C%' AND unit_price > 0 AND quantity > 0
)
SELECT
    * EXCLUDE (guest) REPLACE (if(guest, 'GUEST', customer_id) AS customer_id),
    if(guest, 'Guest', 'Registered') AS customer_type,
    if(guest, NULL, customer_id) AS account,
    round_even(quantity * unit_price * 100, 0)::BIGINT AS cents
FROM lines
