SELECT line_no, shipping_mode, shipping_mode_id, order_region, order_region_id, category_name,
    category_id AS category_name_id
FROM keyed_lines
