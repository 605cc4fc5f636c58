WITH printed AS (
    SELECT *, try_cast(value::VARCHAR AS DECIMAL(38, 4))::VARCHAR AS number
    FROM loaded_facts JOIN metrics USING (metric)
)
SELECT 'dim_category' AS table_name, category_name_id AS row_id, category_name AS label FROM category_lookup
UNION ALL SELECT 'dim_order_region', order_region_id, order_region_name FROM region_lookup
UNION ALL SELECT 'dim_shipping_mode', shipping_mode_id, shipping_mode_name FROM mode_lookup
UNION ALL SELECT 'dim_date', date_id, full_date::VARCHAR FROM loaded_dates
UNION ALL
SELECT table_name, fact_id,
    IF(metric = 'delay', 'Delay: ' || number || ', Late: ' || IF(value > 0, 'True', 'False'),
        category_name || ' - ' || number)
FROM printed LEFT JOIN category_lookup ON category_id = category_name_id
