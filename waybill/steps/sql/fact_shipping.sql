SELECT fact_id AS shipping_fact_id, date_id, customer_id, product_id, shipping_delay, is_late, customer_key, product_key
FROM keyed_lines
