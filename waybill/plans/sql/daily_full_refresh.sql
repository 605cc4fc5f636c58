WITH placed AS (SELECT *, row_number() OVER (ORDER BY file_name, line_no) AS place FROM clean_records),
seen AS (
    SELECT *, min(place) OVER (PARTITION BY order_ts) AS date_seen,
        min(place) OVER (PARTITION BY customer_id, segment, cust_city, order_state, cust_country) AS customer_seen,
        min(place) OVER (PARTITION BY category_name, product_id, department, price) AS product_seen
    FROM placed
),
facts AS (
    SELECT *, dense_rank() OVER (ORDER BY date_seen) + dense_rank() OVER (ORDER BY customer_seen)
        + dense_rank() OVER (ORDER BY product_seen) AS key_sum
    FROM seen
)
SELECT 'staging' AS table_name, count(*) AS n_rows, NULL::DOUBLE AS measure_total, NULL::BIGINT AS key_total
FROM records
UNION ALL SELECT 'dim_date', count(DISTINCT date_seen), NULL, NULL FROM facts
UNION ALL SELECT 'dim_customer', count(DISTINCT customer_seen), NULL, NULL FROM facts
UNION ALL SELECT 'dim_product', count(DISTINCT product_seen), NULL, NULL FROM facts
UNION ALL SELECT 'dim_shipping_mode', count(DISTINCT [shipping_mode]), NULL, NULL FROM facts
UNION ALL SELECT 'dim_geography', count(DISTINCT [order_region, cust_country, order_state]), NULL, NULL FROM facts
UNION ALL SELECT 'fact_sales', count(*), coalesce(sum(sales_value), 0), coalesce(sum(key_sum), 0)::BIGINT FROM facts
UNION ALL SELECT 'fact_profit', count(*), coalesce(sum(profit_value), 0), coalesce(sum(key_sum), 0)::BIGINT FROM facts
UNION ALL SELECT 'fact_shipping', count(*), coalesce(sum(shipping_delay), 0), coalesce(sum(key_sum), 0)::BIGINT
FROM facts
