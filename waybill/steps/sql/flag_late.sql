SELECT line_no, shipping_delay, is_late FROM staged_lines
