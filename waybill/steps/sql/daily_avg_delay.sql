SELECT full_date, y AS avg_delay FROM points WHERE metric = 'delay'
