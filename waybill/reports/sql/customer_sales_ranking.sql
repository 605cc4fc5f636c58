SELECT *, row_number() OVER ranked AS sales_rank,
    round(sum(total_sales) OVER ranked, 4) / nullif(round(sum(total_sales) OVER (), 4), 0) AS cumulative_share
FROM (
    SELECT customer_id, count(*) AS n_lines, round(coalesce(sum(sales_value), 0), 4) AS total_sales,
        round(coalesce(sum(profit_value), 0), 4) AS total_profit, max(order_day) AS last_order_date
    FROM clean_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
)
WINDOW ranked AS (ORDER BY total_sales DESC, customer_id)
