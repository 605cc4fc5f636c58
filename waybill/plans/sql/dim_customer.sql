SELECT DISTINCT customer_id, segment, cust_city AS city, order_state AS state, cust_country AS country, customer_key
FROM keyed_lines
