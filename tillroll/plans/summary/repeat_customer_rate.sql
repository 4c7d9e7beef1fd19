SELECT
    count(*) AS total_customers,
    count(*) FILTER (frequency > 1) AS repeat_customers,
    (2000 * repeat_customers + total_customers) // nullif(2 * total_customers, 0) / 10 AS repeat_rate
FROM {rfm_metrics}
