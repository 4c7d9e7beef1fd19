SELECT * FROM {monthly_revenue:read_transactions}
