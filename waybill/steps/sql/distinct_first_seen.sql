SELECT customer_id, segment, cust_city, order_state, cust_country, min(line_no) AS line_no FROM clean_lines GROUP BY ALL
