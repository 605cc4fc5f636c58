SELECT line_no, days_real, days_scheduled, sales_value, profit_value FROM staged_lines
