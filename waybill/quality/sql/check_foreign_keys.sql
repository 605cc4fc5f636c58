WITH facts AS (SELECT * FROM fact_rows JOIN metrics USING (metric))
SELECT * FROM (
    SELECT file_name AS table_name, fact_id, 'id_date' AS column_name, date_id AS missing_id
    FROM facts ANTI JOIN loaded_dates USING (date_id)
    UNION SELECT file_name, fact_id, 'shipping_mode_id', shipping_mode_id
    FROM facts ANTI JOIN mode_lookup USING (shipping_mode_id)
    UNION SELECT file_name, fact_id, 'order_region_id', order_region_id
    FROM facts ANTI JOIN region_lookup USING (order_region_id)
    UNION SELECT file_name, fact_id, 'category_id', category_id
    FROM facts ANTI JOIN category_lookup ON category_id = category_name_id
)
WHERE missing_id IS NOT NULL
