WITH lookups (table_name, id_column, name_column, n) AS (
    SELECT 'dim_category', 'category_name_id', 'category_name', count(*) FROM category_lookup
    WHERE length(category_name) <= 255
    UNION ALL SELECT 'dim_order_region', 'order_region_id', 'order_region_name', count(*) FROM region_lookup
    WHERE length(order_region_name) <= 255
    UNION ALL SELECT 'dim_shipping_mode', 'shipping_mode_id', 'shipping_mode_name', count(*) FROM mode_lookup
    WHERE length(shipping_mode_name) <= 255
),
facts AS (
    SELECT metric, table_name, count(fact_id) AS n, count(shipping_mode_id) AS n_modes,
        count(order_region_id) AS n_regions, count(category_id) AS n_categories
    FROM metrics LEFT JOIN loaded_facts USING (metric) GROUP BY ALL
)
SELECT 'dim_date' AS table_name, unnest(['date_id', 'date_time', 'full_date', 'day', 'month', 'year']) AS column_name,
    unnest(['bigint', 'timestamp', 'date', 'int', 'int', 'int']) AS data_type,
    (SELECT count(*) FROM loaded_dates) AS n_filled
UNION ALL SELECT table_name, unnest([id_column, name_column]), unnest(['bigint', 'string']), n FROM lookups
UNION ALL SELECT table_name, unnest([table_name[6:] || '_fact_id', 'date_id', 'shipping_mode_id', 'order_region_id']),
    'bigint', unnest([n, n, n_modes, n_regions]) FROM facts
UNION ALL SELECT table_name, unnest(['category_id', metric || '_value']), unnest(['bigint', 'double']),
    unnest([n_categories, n]) FROM facts WHERE metric <> 'delay'
UNION ALL SELECT table_name, unnest(['shipping_delay', 'is_late']), unnest(['double', 'boolean']), n
FROM facts WHERE metric = 'delay'
