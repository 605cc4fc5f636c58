SELECT fact_id AS profit_fact_id, date_id, customer_id, product_id, profit_value, customer_key, product_key
FROM keyed_lines
