WITH missing AS (SELECT list(missing_text) AS texts FROM {missing_texts}),
records AS (
    SELECT file_name, header, [if(list_contains(texts, field), NULL, field) FOR field IN fields] AS cells
    FROM (SELECT *, (FROM missing) AS texts FROM {export_fields})
    WHERE accepted AND is_good
)
SELECT
    file_name,
    cells[list_position(header, 'InvoiceNo')] AS invoice_no,
    cells[list_position(header, 'StockCode')] AS stock_code,
    cells[list_position(header, 'Description')] AS description,
    cells[list_position(header, 'Quantity')] AS quantity,
    cells[list_position(header, 'InvoiceDate')] AS invoice_date,
    cells[list_position(header, 'UnitPrice')] AS unit_price,
    cells[list_position(header, 'CustomerID')] AS customer_id,
    cells[list_position(header, 'Country')] AS country
FROM records
