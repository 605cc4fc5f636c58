WITH open_days AS (
    SELECT *,
        unnest(range(least(shipping_ts::DATE, (SELECT max(order_day) + 1 FROM clean_lines)) - order_day))::INT AS age
    FROM clean_lines
)
SELECT shipping_mode, order_region, order_day + age AS full_date, count(*) AS open_lines,
    coalesce(sum(sales_value), 0) AS open_sales, count(*) FILTER (age >= days_scheduled) AS overdue_lines,
    max(age) AS oldest_age_days
FROM open_days GROUP BY ALL
