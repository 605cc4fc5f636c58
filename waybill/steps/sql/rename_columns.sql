SELECT line_no, customer_id, segment, cust_city AS city, order_state AS state, cust_country AS country FROM clean_lines
