SELECT grouping(year, shipping_mode_id, order_region_id, category_id)::INT AS rolled_up,
    year, shipping_mode_id, order_region_id, category_id,
    count(*) FILTER (metric = 'sales') AS sales_facts, count(*) FILTER (metric = 'profit') AS profit_facts,
    coalesce(sum(value) FILTER (metric = 'sales'), 0) AS total_sales,
    coalesce(sum(value) FILTER (metric = 'profit'), 0) AS total_profit
FROM (SELECT *, year(full_date)::INT AS year FROM loaded_facts WHERE metric <> 'delay')
GROUP BY CUBE (year, shipping_mode_id, order_region_id, category_id) HAVING count(*) > 0
