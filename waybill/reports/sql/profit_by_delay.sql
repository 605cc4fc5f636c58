SELECT d.shipping_mode_id, d.value AS shipping_delay, count(*) AS shipments, coalesce(sum(s.value), 0) AS total_sales,
    coalesce(sum(p.value), 0) AS total_profit, count(*) FILTER (p.value < 0) AS loss_lines
FROM loaded_facts d
LEFT JOIN (SELECT * FROM loaded_facts WHERE metric = 'sales') s USING (fact_id)
LEFT JOIN (SELECT * FROM loaded_facts WHERE metric = 'profit') p USING (fact_id)
WHERE d.metric = 'delay' GROUP BY ALL
