SELECT table_name, metric NOT IN (SELECT metric FROM loaded_facts) AS is_empty FROM metrics
UNION ALL SELECT 'dim_date', count(*) = 0 FROM loaded_dates
UNION ALL VALUES ('dim_shipping_mode', true), ('dim_order_region', true), ('dim_category', true)
