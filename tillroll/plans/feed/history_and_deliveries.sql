SELECT * FROM sales_raw UNION ALL BY NAME SELECT * FROM invoice_feed
