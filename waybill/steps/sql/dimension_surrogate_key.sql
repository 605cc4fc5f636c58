SELECT customer_id, segment, cust_city, order_state, cust_country, line_no, customer_key
FROM keyed_lines WHERE line_no = customer_seen
