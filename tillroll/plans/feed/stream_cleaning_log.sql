SELECT * FROM {cleaning_log:delivered_lines}
