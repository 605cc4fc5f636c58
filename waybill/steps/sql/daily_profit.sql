SELECT full_date, y AS total_profit FROM points WHERE metric = 'profit'
