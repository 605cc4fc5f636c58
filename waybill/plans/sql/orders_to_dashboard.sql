WITH days AS (
    SELECT order_day, sum(sales_value) AS sales, sum(profit_value) AS profit, avg(shipping_delay) AS delay
    FROM clean_lines GROUP BY order_day
),
series AS (
    SELECT *, row_number() OVER (PARTITION BY metric ORDER BY order_day) - 1 AS x
    FROM days UNPIVOT (y FOR metric IN (sales, profit, delay))
),
lines AS (
    SELECT metric, count(*) AS n, IF(count(*) = 1, 0, regr_slope(y, x)) AS slope, avg(y) - slope * avg(x) AS intercept
    FROM series GROUP BY metric
),
ahead AS (SELECT metric, intercept + slope * (n + step - 1) AS predicted FROM lines, steps)
SELECT coalesce(sum(sales_value), 0) AS total_sales, coalesce(sum(profit_value), 0) AS total_profit,
    coalesce(avg(shipping_delay), 0) AS avg_delay, count(shipping_delay) AS total_shipments,
    (SELECT coalesce(sum(predicted), 0) FROM ahead WHERE metric = 'sales') AS total_sales_prediction,
    (SELECT coalesce(sum(predicted), 0) FROM ahead WHERE metric = 'profit') AS total_profit_prediction,
    (SELECT coalesce(sum(predicted), 0) FROM ahead WHERE metric = 'delay') AS total_delay_prediction
FROM clean_lines
