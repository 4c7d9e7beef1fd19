SELECT row_number() OVER (ORDER BY stage)::INT AS position, * FROM {conversion_funnel} ORDER BY position
