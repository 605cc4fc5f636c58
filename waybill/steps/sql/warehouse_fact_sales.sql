SELECT fact_id AS sales_fact_id, date_id, shipping_mode_id, order_region_id, category_id, sales_value
FROM keyed_lines WHERE sales_value IS NOT NULL
