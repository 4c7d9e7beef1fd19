SELECT date_trunc('month', latest)::DATE AS as_of_month, customer_id, recency, frequency, monetary, rfm_score, segment
FROM {segment_snapshots}
WHERE snapshot = 'month'
