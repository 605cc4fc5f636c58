SELECT DISTINCT date_id, order_ts AS date_time, order_day AS full_date, day(order_ts)::INT AS day,
    month(order_ts)::INT AS month, year(order_ts)::INT AS year
FROM keyed_lines
