SELECT name AS output_name, row_count, control_total FROM {control_totals:read_transactions}
