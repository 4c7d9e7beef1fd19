SELECT * FROM invoice_feed
