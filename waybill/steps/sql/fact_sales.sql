SELECT fact_id AS sales_fact_id, date_id, customer_id, product_id, sales_value, customer_key, product_key
FROM keyed_lines
