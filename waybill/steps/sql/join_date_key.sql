SELECT line_no, order_ts, date_id, order_day AS full_date FROM keyed_lines
