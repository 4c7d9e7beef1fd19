WITH snapshots AS {segment_snapshots},
sales AS {sales_in_cents},
recent AS (
    SELECT account AS customer_id, sum(cents) AS cents
    FROM sales
    WHERE invoice_date > (SELECT max(invoice_date) - INTERVAL 90 DAY FROM sales)
    GROUP BY account
)
SELECT
    coalesce(earlier.segment, 'New') AS from_segment,
    later.segment AS to_segment,
    count(*) AS customers,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY earlier.segment) AS pct_of_from,
    coalesce(sum(cents), 0) / 100 AS recent_revenue
FROM (FROM snapshots WHERE snapshot = 'now') AS later
LEFT JOIN (FROM snapshots WHERE snapshot = 'before') AS earlier USING (customer_id)
LEFT JOIN recent USING (customer_id)
GROUP BY earlier.segment, later.segment
