WITH ordered AS (
    SELECT received_at,
        row_number() OVER (PARTITION BY order_item_id ORDER BY received_at NULLS FIRST, line_no) AS of_item,
        row_number() OVER (
            PARTITION BY order_item_id, order_ts, customer_id, product_id, sales_value, profit_value, shipping_delay
            ORDER BY received_at NULLS FIRST, line_no
        ) AS of_values
    FROM (SELECT * FROM clean_lines UNION ALL BY NAME SELECT * FROM clean_updates) WHERE order_item_id IS NOT NULL
)
SELECT received_at, count(*) AS n_lines, count(*) FILTER (of_item = 1) AS new_items,
    count(*) FILTER (of_item > 1 AND of_values = 1) AS corrections, count(*) FILTER (of_values > 1) AS resends
FROM ordered WHERE received_at IS NOT NULL GROUP BY received_at
