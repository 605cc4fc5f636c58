SELECT 'dim_shipping_mode' AS table_name, shipping_mode_id AS member_id, shipping_mode AS member_name FROM keyed_lines
UNION SELECT 'dim_order_region', order_region_id, order_region FROM keyed_lines
UNION SELECT 'dim_category', category_id, category_name FROM keyed_lines
