SELECT full_date, y AS total_sales FROM points WHERE metric = 'sales'
