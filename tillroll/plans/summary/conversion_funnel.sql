WITH stages AS (
    SELECT
        unnest(['1. Total Orders Placed', '2. Orders With Revenue', '3. Registered Customers', '4. Repeat Customers'])
            AS stage,
        unnest([total_orders, paid_orders, total_customers, repeat_customers]) AS count,
        total_orders
    FROM {order_value} POSITIONAL JOIN {repeat_customer_rate}
)
SELECT stage, count, (2000 * count + total_orders) // nullif(2 * total_orders, 0) / 10 AS pct_of_top FROM stages
