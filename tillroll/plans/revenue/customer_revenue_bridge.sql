WITH months AS (
    SELECT
        account,
        make_date(year, month, 1) AS sold_in,
        sum(cents) AS cents,
        row_number() OVER (PARTITION BY account ORDER BY year, month) AS nth
    FROM {sales_in_cents}
    GROUP BY account, year, month
),
calendar AS (
    SELECT unnest(generate_series(min(sold_in) + INTERVAL 1 MONTH, max(sold_in), INTERVAL 1 MONTH))::DATE FROM months
),
pairs AS (
    SELECT
        coalesce(this.sold_in, prior.next_month) AS month_start,
        coalesce(this.account, prior.account) IS NOT NULL AS registered,
        this.nth,
        this.cents,
        prior.cents AS cents_before,
        coalesce(this.cents, 0) - coalesce(prior.cents, 0) AS change
    FROM months AS this
    FULL JOIN (SELECT *, (sold_in + INTERVAL 1 MONTH)::DATE AS next_month FROM months) AS prior
        ON this.account IS NOT DISTINCT FROM prior.account AND this.sold_in = prior.next_month
)
SELECT
    month_start,
    coalesce(sum(cents_before), 0) / 100 AS previous_revenue,
    sum(if(registered, 0, change)) / 100 AS guests,
    sum(if(registered AND nth = 1, change, 0)) / 100 AS new_customers,
    sum(if(registered AND nth > 1 AND cents_before IS NULL, change, 0)) / 100 AS returning_customers,
    sum(if(registered AND cents IS NULL, change, 0)) / 100 AS absent_customers,
    sum(if(registered AND cents > cents_before, change, 0)) / 100 AS higher_spend,
    sum(if(registered AND cents < cents_before, change, 0)) / 100 AS lower_spend,
    coalesce(sum(cents), 0) / 100 AS total_revenue
FROM pairs
WHERE month_start IN (FROM calendar)
GROUP BY month_start
