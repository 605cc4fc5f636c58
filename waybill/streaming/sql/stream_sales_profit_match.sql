SELECT fact_id, s.full_date, s.value AS sales_value, p.value AS profit_value, p.value / nullif(s.value, 0) AS margin
FROM loaded_facts s JOIN loaded_facts p USING (fact_id) WHERE s.metric = 'sales' AND p.metric = 'profit'
