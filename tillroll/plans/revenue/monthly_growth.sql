WITH traded AS (SELECT make_date(year, month, 1) AS start, sum(cents) AS cents FROM {sales_in_cents} GROUP BY ALL),
calendar AS (SELECT unnest(generate_series(min(start), max(start), INTERVAL 1 MONTH))::DATE AS start FROM traded),
months AS (SELECT start, coalesce(cents, 0) AS cents FROM calendar LEFT JOIN traded USING (start))
SELECT
    year(this.start)::INT AS year,
    month(this.start)::INT AS month,
    this.cents / 100 AS total_revenue,
    100 * (this.cents - month_ago.cents) / nullif(month_ago.cents, 0) AS mom_growth_pct,
    100 * (this.cents - year_ago.cents) / nullif(year_ago.cents, 0) AS yoy_growth_pct,
    sum(this.cents) OVER (PARTITION BY year(this.start) ORDER BY this.start) / 100 AS ytd_revenue
FROM months AS this
LEFT JOIN months AS month_ago ON month_ago.start = this.start - INTERVAL 1 MONTH
LEFT JOIN months AS year_ago ON year_ago.start = this.start - INTERVAL 1 YEAR
