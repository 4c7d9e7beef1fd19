SELECT
    * EXCLUDE (step) REPLACE (
        invoice_date
            .regexp_replace('^(\d{4})-(\d\d)-(\d\d)[ T](\d\d:\d\d)(:\d\d)?$', '\3/\2/\1 \4')
            .regexp_replace('^(\d\d?/\d\d?/\d{4} \d\d?:\d\d):\d\d$', '\1') AS invoice_date,
        unit_price.regexp_replace('^(\d+),(\d\d?)$', '\1.\2').regexp_replace('^[£$€] ?([\d.]+)$', '\1') AS unit_price,
        quantity.regexp_replace('^(\d+) ?pcs$', '\1') AS quantity
    ),
    step AS repaired_step
FROM {rejected_lines}
