SELECT date_id, full_date::TIMESTAMP AS date_time, full_date, day(full_date)::INT AS day,
    month(full_date)::INT AS month, year(full_date)::INT AS year
FROM loaded_dates
