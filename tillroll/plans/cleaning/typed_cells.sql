-- Every raw row with its eight cells typed, beside the row as it arrived.
WITH missing AS {missing_texts},
parsed AS (
    SELECT
        *,
        arrived,
        ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *' AS numeral,
        try_cast(quantity AS DOUBLE) AS units,
        try_cast(unit_price AS DOUBLE) AS price,
        try_strptime(invoice_date, '%d/%m/%Y %H:%M') AS moment
    FROM {raw} AS arrived
)
SELECT
    CASE WHEN invoice_no NOT IN (FROM missing) THEN invoice_no END AS invoice_no,
    CASE WHEN stock_code NOT IN (FROM missing) THEN stock_code END AS stock_code,
    CASE WHEN description NOT IN (FROM missing) THEN description END AS description,
    CASE WHEN regexp_full_match(quantity, numeral) AND isfinite(units) THEN units END AS quantity,
    CASE
        WHEN regexp_full_match(invoice_date, '\d\d?/\d\d?/\d{4} ([01]?\d|2[0-3]):\d\d') AND year(moment) > 0 THEN moment
    END AS invoice_date,
    CASE WHEN regexp_full_match(unit_price, numeral) AND isfinite(price) THEN price END AS unit_price,
    CASE WHEN customer_id NOT IN (FROM missing) THEN customer_id END AS customer_id,
    CASE WHEN country NOT IN (FROM missing) THEN country END AS country,
    arrived
FROM parsed
