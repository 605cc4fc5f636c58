SELECT line_no, days_real, days_scheduled, shipping_delay FROM staged_lines
