SELECT
    period,
    count(*) AS line_count,
    sum(cents) / 100 AS total_revenue,
    count(*) FILTER (account IS NULL) AS guest_lines,
    coalesce(sum(cents) FILTER (account IS NULL), 0) / 100 AS guest_revenue,
    100 * guest_lines / line_count AS guest_line_pct,
    100 * guest_revenue / nullif(total_revenue, 0) AS guest_revenue_pct
FROM (SELECT *, unnest([strftime(invoice_date, '%Y-%m'), 'all']) AS period FROM {sales_in_cents})
GROUP BY period
