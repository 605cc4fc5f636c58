SELECT metric, x, full_date, y AS value FROM points
