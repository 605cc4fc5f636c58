SELECT line_no, order_day, strftime(order_day, '%b %Y') AS label FROM clean_lines
