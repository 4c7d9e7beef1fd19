WITH months AS (
    SELECT stock_code, make_date(year, month, 1) AS sold_in, sum(cents)::BIGINT AS cents, sum(quantity) AS units
    FROM {sales_in_cents}
    GROUP BY ALL
),
calendar AS (
    SELECT unnest(generate_series(min(sold_in) + INTERVAL 1 MONTH, max(sold_in), INTERVAL 1 MONTH))::DATE FROM months
),
pairs AS (
    SELECT
        coalesce(this.sold_in, prior.next_month) AS month_start,
        round_even(prior.cents * (this.units - prior.units) / prior.units, 0)::BIGINT AS volume,
        this.cents,
        prior.cents AS cents_before,
        coalesce(this.cents, 0) - coalesce(prior.cents, 0) AS change
    FROM months AS this
    FULL JOIN (SELECT *, (sold_in + INTERVAL 1 MONTH)::DATE AS next_month FROM months) AS prior
        ON this.stock_code IS NOT DISTINCT FROM prior.stock_code AND this.sold_in = prior.next_month
)
SELECT
    month_start,
    coalesce(sum(cents_before), 0) / 100 AS previous_revenue,
    coalesce(sum(volume), 0) / 100 AS volume_effect,
    coalesce(sum(change - volume), 0) / 100 AS price_effect,
    sum(if(cents_before IS NULL, change, 0)) / 100 AS products_gained,
    sum(if(cents IS NULL, change, 0)) / 100 AS products_lost,
    coalesce(sum(cents), 0) / 100 AS total_revenue
FROM pairs
WHERE month_start IN (FROM calendar)
GROUP BY month_start
