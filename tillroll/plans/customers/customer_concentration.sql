WITH spend AS (
    SELECT country, sum(cents) AS cents
    FROM {sales_in_cents}
    WHERE account IS NOT NULL AND country IS NOT NULL
    GROUP BY country, account
),
ranked AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY country) AS peers,
        row_number() OVER largest_first AS place,
        sum(cents) OVER largest_first AS so_far
    FROM spend
    WINDOW largest_first AS (PARTITION BY country ORDER BY cents DESC ROWS UNBOUNDED PRECEDING)
)
SELECT
    country,
    count(*) AS customers,
    sum(cents) / 100 AS total_revenue,
    100 * max(cents) / nullif(sum(cents), 0) AS largest_customer_pct,
    100 * sum(cents) FILTER (place <= ceil(peers / 10)) / nullif(sum(cents), 0) AS top_tenth_pct,
    sum(so_far - place * cents) / nullif(count(*) * sum(cents), 0) AS gini
FROM ranked
GROUP BY country
