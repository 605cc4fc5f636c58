SELECT year(order_ts)::INT AS year, segment, department, count(*) AS n_lines,
    coalesce(sum(sales_value), 0) AS total_sales
FROM clean_lines GROUP BY ALL
