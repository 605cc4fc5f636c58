WITH texts (table_name, key_value, column_name, cell, longest) AS (
    SELECT 'date_file', id_date, 'full_date', full_date, 100 FROM date_file
    UNION ALL SELECT 'category_lookup', category_name_id, 'category_name', category_name, 255 FROM category_lookup
    UNION ALL SELECT 'region_lookup', order_region_id, 'order_region_name', order_region_name, 255 FROM region_lookup
    UNION ALL SELECT 'mode_lookup', shipping_mode_id, 'shipping_mode_name', shipping_mode_name, 255 FROM mode_lookup
),
facts AS (SELECT * FROM fact_rows JOIN metrics USING (metric))
SELECT table_name, key_value, column_name, IF(cell IS NULL, 'not_null', 'max_length') AS rule
FROM texts WHERE cell IS NULL OR length(cell) > longest
UNION SELECT file_name, fact_id, 'id_date', 'not_null' FROM facts WHERE date_id IS NULL
UNION SELECT file_name, fact_id, 'shipping_mode_id', 'not_null' FROM facts WHERE shipping_mode_id IS NULL
UNION SELECT file_name, fact_id, 'order_region_id', 'not_null' FROM facts WHERE order_region_id IS NULL
UNION SELECT file_name, fact_id, 'category_id', 'not_null' FROM facts WHERE category_id IS NULL AND metric <> 'delay'
UNION SELECT file_name, fact_id, IF(metric = 'delay', 'shipping_delay', metric || '_value'), 'not_null'
FROM facts WHERE value IS NULL OR NOT isfinite(value)
