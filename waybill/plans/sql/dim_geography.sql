SELECT DISTINCT order_region AS region, cust_country AS country, order_state AS state, geography_id FROM keyed_lines
