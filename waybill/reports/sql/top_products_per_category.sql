SELECT year, category_name,
    (row_number() OVER (PARTITION BY year, category_name ORDER BY total_sales DESC, product_id))::INT AS sales_rank,
    product_id, total_sales, total_profit, n_lines
FROM (
    SELECT year(order_day)::INT AS year, category_name, product_id, round(sum(sales_value), 4) AS total_sales,
        coalesce(sum(profit_value), 0) AS total_profit, count(*) AS n_lines
    FROM clean_lines WHERE product_id IS NOT NULL AND sales_value IS NOT NULL GROUP BY ALL
)
QUALIFY sales_rank <= 10
