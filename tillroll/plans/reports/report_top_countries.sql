SELECT row_number() OVER (ORDER BY total_revenue DESC, country)::INT AS position, * EXCLUDE (country_group)
FROM {revenue_by_country}
ORDER BY position
LIMIT 10
