SELECT fact_id AS shipping_fact_id, date_id, shipping_mode_id, order_region_id, value AS shipping_delay,
    value > 0 AS is_late
FROM loaded_facts WHERE metric = 'delay'
