SELECT order_item_id, count(*) AS n_lines,
    count(DISTINCT (order_ts, sales_value, profit_value, shipping_delay)) AS n_variants,
    min(line_no) AS first_line_no, max(line_no) AS last_line_no,
    coalesce(sum(sales_value) FILTER (superseded), 0) AS excess_sales
FROM (SELECT *, line_no < max(line_no) OVER (PARTITION BY order_item_id) AS superseded FROM clean_lines)
WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING count(*) > 1
