SELECT * FROM {sales_in_cents} ANTI JOIN charge_codes USING (stock_code) WHERE stock_code IS NOT NULL
