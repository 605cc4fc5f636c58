SELECT (3 - grouping(order_region) - grouping(cust_country) - grouping(order_state))::INT AS level,
    order_region AS region, cust_country AS country, order_state AS state, count(*) AS n_lines,
    count(DISTINCT customer_id) AS n_customers, coalesce(sum(sales_value), 0) AS total_sales,
    coalesce(sum(profit_value), 0) AS total_profit, avg((shipping_delay > 0)::INT) AS late_rate
FROM clean_lines GROUP BY ROLLUP (order_region, cust_country, order_state) HAVING count(*) > 0
