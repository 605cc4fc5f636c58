SELECT fact_id AS profit_fact_id, date_id, shipping_mode_id, order_region_id, category_id, profit_value
FROM keyed_lines WHERE profit_value IS NOT NULL
