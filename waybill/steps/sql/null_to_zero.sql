SELECT d.full_date, coalesce(sum(value) FILTER (metric = 'sales'), 0) AS total_sales
FROM loaded_dates d LEFT JOIN loaded_facts USING (date_id) GROUP BY d.full_date
