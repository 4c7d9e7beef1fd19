SELECT
    file_name,
    accepted,
    missing_columns,
    count(*) - 1 AS data_lines,
    if(accepted, count(*) FILTER (line = ''), NULL) AS empty_lines,
    if(accepted, count(*) FILTER (NOT is_header AND line <> '' AND NOT is_good), NULL) AS malformed_records,
    if(accepted, count(*) FILTER (is_good), NULL) AS good_records,
    if(accepted, count(*) FILTER (is_good AND len(fields) < len(header)), NULL) AS short_records
FROM {export_fields}
GROUP BY file_name, accepted, missing_columns
