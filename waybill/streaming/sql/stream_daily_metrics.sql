SELECT order_day AS full_date, count(*) AS n_lines, sum(sales_value) AS total_sales, sum(profit_value) AS total_profit,
    avg(shipping_delay) AS avg_delay, count(*) FILTER (is_late) AS late_lines
FROM clean_lines GROUP BY order_day
