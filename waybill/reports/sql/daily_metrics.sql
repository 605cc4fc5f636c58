SELECT full_date, row_number() OVER (ORDER BY full_date) - 1 AS position,
    sum(value) FILTER (metric = 'sales') AS total_sales, sum(value) FILTER (metric = 'profit') AS total_profit,
    avg(value) FILTER (metric = 'delay') AS avg_delay, count(*) FILTER (metric = 'delay') AS shipments
FROM loaded_facts GROUP BY full_date
