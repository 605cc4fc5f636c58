SELECT line_no, order_ts, order_day FROM clean_lines
