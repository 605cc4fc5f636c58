SELECT line_no, customer_id, segment, cust_city, order_state, cust_country, customer_key FROM keyed_lines
