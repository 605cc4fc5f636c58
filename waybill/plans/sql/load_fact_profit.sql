SELECT fact_id AS profit_fact_id, date_id, shipping_mode_id, order_region_id, category_id, value AS profit_value
FROM loaded_facts WHERE metric = 'profit'
