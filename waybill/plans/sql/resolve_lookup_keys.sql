SELECT line_no,
    (SELECT min(shipping_mode_id) FROM mode_lookup WHERE shipping_mode_name IS NOT DISTINCT FROM l.shipping_mode)
        AS shipping_mode_id,
    (SELECT min(order_region_id) FROM region_lookup WHERE order_region_name IS NOT DISTINCT FROM l.order_region)
        AS order_region_id,
    (SELECT min(category_name_id) FROM category_lookup c WHERE c.category_name IS NOT DISTINCT FROM l.category_name)
        AS category_id
FROM clean_lines l
