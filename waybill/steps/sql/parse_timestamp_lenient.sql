SELECT line_no, order_ts, shipping_ts FROM staged_lines
