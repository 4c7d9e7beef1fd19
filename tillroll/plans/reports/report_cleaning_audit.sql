SELECT row_number() OVER (ORDER BY rows_removed DESC, step)::INT AS position, * FROM {cleaning_log} ORDER BY position
