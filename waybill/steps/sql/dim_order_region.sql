SELECT DISTINCT order_region AS order_region_name, order_region_id FROM keyed_lines
