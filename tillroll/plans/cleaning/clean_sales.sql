SELECT * EXCLUDE (account, cents), cents / 100 AS revenue FROM {sales_in_cents}
