SELECT table_name, fact_id, date_id, shipping_mode_id, order_region_id,
    IF(metric = 'delay', NULL, category_id) AS category_id,
    CASE metric WHEN 'sales' THEN sales_value WHEN 'profit' THEN profit_value ELSE shipping_delay END AS measure,
    IF(metric = 'delay', is_late, NULL) AS is_late
FROM keyed_lines, metrics WHERE measure IS NOT NULL
