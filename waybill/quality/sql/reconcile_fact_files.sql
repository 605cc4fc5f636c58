SELECT *, IF(sales_date_id IS NULL OR profit_date_id IS NULL OR shipping_date_id IS NULL, 'missing', 'date_mismatch')
    AS problem
FROM (SELECT fact_id, date_id AS sales_date_id FROM loaded_facts WHERE metric = 'sales')
FULL JOIN (SELECT fact_id, date_id AS profit_date_id FROM loaded_facts WHERE metric = 'profit') USING (fact_id)
FULL JOIN (SELECT fact_id, date_id AS shipping_date_id FROM loaded_facts WHERE metric = 'delay') USING (fact_id)
WHERE (sales_date_id = profit_date_id AND sales_date_id = shipping_date_id) IS NOT TRUE
