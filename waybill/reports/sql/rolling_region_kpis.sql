SELECT order_region, order_day + age::INT AS full_date, count(*) AS n_lines,
    coalesce(sum(sales_value), 0) AS total_sales,
    avg(shipping_delay) AS avg_delay, count(DISTINCT customer_id) AS n_customers
FROM clean_lines, range(28) ages (age)
WHERE full_date <= (SELECT max(order_day) FROM clean_lines) GROUP BY ALL
