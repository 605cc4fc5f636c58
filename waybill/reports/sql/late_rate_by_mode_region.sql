SELECT strftime(full_date, '%Y-%m') AS order_month, shipping_mode_id, order_region_id, shipping_mode_name,
    order_region_name, count(*) AS shipments, avg((value > 0)::INT) AS late_rate, avg(value) AS avg_delay,
    list(value ORDER BY value)[(count(*) + 1) // 2] AS median_delay,
    list(value ORDER BY value)[(9 * count(*) + 9) // 10] AS p90_delay
FROM loaded_facts LEFT JOIN mode_lookup USING (shipping_mode_id) LEFT JOIN region_lookup USING (order_region_id)
WHERE metric = 'delay' GROUP BY ALL
