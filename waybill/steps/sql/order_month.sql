SELECT line_no, order_ts, order_month FROM staged_lines
