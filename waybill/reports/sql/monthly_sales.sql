SELECT order_month, count(*) AS n_lines, sum(sales_value) AS total_sales FROM clean_lines GROUP BY order_month
