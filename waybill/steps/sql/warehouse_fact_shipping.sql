SELECT fact_id AS shipping_fact_id, date_id, shipping_mode_id, order_region_id, shipping_delay, is_late
FROM keyed_lines WHERE shipping_delay IS NOT NULL
