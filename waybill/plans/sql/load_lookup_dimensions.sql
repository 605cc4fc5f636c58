SELECT * FROM (
    SELECT 'dim_category' AS table_name, category_name_id AS member_id, category_name AS member_name
    FROM category_lookup
    UNION ALL SELECT 'dim_order_region', order_region_id, order_region_name FROM region_lookup
    UNION ALL SELECT 'dim_shipping_mode', shipping_mode_id, shipping_mode_name FROM mode_lookup
)
WHERE length(member_name) <= 255
