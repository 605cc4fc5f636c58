SELECT fact_id AS sales_fact_id, date_id, value AS sales_value FROM loaded_facts WHERE metric = 'sales'
