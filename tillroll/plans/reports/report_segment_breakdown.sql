WITH sizes AS (
    SELECT
        segment,
        count(*) AS customers,
        sum(count(*)) OVER () AS everyone,
        sum(round(monetary * 100)::BIGINT) AS cents
    FROM {customer_segments}
    GROUP BY segment
),
shares AS (
    SELECT
        segment,
        customers,
        (2000 * customers + everyone) // (2 * everyone) / 10 AS pct_of_customers,
        (2 * cents + customers) // (2 * customers) / 100 AS avg_spend
    FROM sizes
)
SELECT row_number() OVER (ORDER BY avg_spend DESC, segment)::INT AS position, * FROM shares ORDER BY position
