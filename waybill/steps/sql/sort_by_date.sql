SELECT x AS position, full_date, y AS total_sales FROM points WHERE metric = 'sales' ORDER BY full_date
