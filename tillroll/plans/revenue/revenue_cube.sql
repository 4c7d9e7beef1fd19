SELECT
    grouping(month_start) = 0 AS by_month,
    grouping(country) = 0 AS by_country,
    grouping(customer_type) = 0 AS by_customer_type,
    month_start,
    country,
    customer_type,
    sum(cents) / 100 AS total_revenue,
    sum(quantity) AS items_sold,
    count(DISTINCT invoice_no) AS orders,
    count(DISTINCT account) AS registered_customers
FROM (SELECT *, make_date(year, month, 1) AS month_start FROM {sales_in_cents})
GROUP BY CUBE (month_start, country, customer_type)
HAVING count(*) > 0
