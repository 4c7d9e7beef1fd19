-- Each line of an export with its fields, null if its quoting is broken, and the header of its file.
WITH numbered AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header FROM export_records
),
trimmed AS (
    SELECT file_name, is_header, regexp_replace(line_text, if(is_header, '^\x{FEFF}|\r$', '\r$'), '', 'g') AS line
    FROM numbered
),
split AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",][^,]*|),)*') THEN [
            if(field LIKE '"%', replace(field[2:-3], '""', '"'), field[:-2])
            FOR field IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",][^,]*|),')
        ] END AS fields
    FROM trimmed
),
headers AS (
    SELECT
        file_name,
        coalesce(fields, []) AS header,
        ['InvoiceNo', 'StockCode', 'Description', 'Quantity', 'InvoiceDate', 'UnitPrice', 'CustomerID', 'Country']
            AS required
    FROM split
    WHERE is_header
),
checked AS (
    SELECT
        file_name,
        header,
        list_sort([name FOR name IN required IF NOT list_contains(header, name)]) AS missing_columns,
        list_sort([name FOR name IN header IF list_contains(required, name)]) = list_sort(required) AS accepted
    FROM headers
)
SELECT *, NOT is_header AND line <> '' AND coalesce(len(fields) <= len(header), false) AS is_good
FROM split JOIN checked USING (file_name)
