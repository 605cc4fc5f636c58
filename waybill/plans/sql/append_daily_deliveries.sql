WITH placed AS (
    SELECT *, row_number() OVER (ORDER BY received_at NULLS FIRST, line_no) AS fact_id
    FROM (SELECT * FROM clean_lines UNION ALL BY NAME SELECT * FROM clean_updates)
),
seen AS (
    SELECT *, min(fact_id) OVER (PARTITION BY order_ts) AS date_seen,
        min(fact_id) OVER (PARTITION BY customer_id, segment, cust_city, order_state, cust_country) AS customer_seen,
        min(fact_id) OVER (PARTITION BY category_name, product_id, department, price) AS product_seen
    FROM placed
)
SELECT line_no, fact_id, dense_rank() OVER (ORDER BY date_seen) AS date_id,
    dense_rank() OVER (ORDER BY customer_seen) AS customer_key,
    dense_rank() OVER (ORDER BY product_seen) AS product_key, sales_value, profit_value, shipping_delay
FROM seen QUALIFY received_at IS NOT NULL
