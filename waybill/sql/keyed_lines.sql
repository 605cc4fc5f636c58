-- Every clean order line with its fact id and the key of its member in each dimension.
keyed_lines AS (
    SELECT *,
        row_number() OVER (ORDER BY line_no) AS fact_id,
        dense_rank() OVER (ORDER BY date_seen) AS date_id,
        dense_rank() OVER (ORDER BY customer_seen) AS customer_key,
        dense_rank() OVER (ORDER BY product_seen) AS product_key,
        dense_rank() OVER (ORDER BY geography_seen) AS geography_id,
        dense_rank() OVER (ORDER BY mode_seen) AS shipping_mode_id,
        dense_rank() OVER (ORDER BY region_seen) AS order_region_id,
        dense_rank() OVER (ORDER BY category_seen) AS category_id
    FROM (
        SELECT *,
            min(line_no) OVER (PARTITION BY order_ts) AS date_seen,
            min(line_no) OVER (PARTITION BY customer_id, segment, cust_city, order_state, cust_country)
                AS customer_seen,
            min(line_no) OVER (PARTITION BY category_name, product_id, department, price) AS product_seen,
            min(line_no) OVER (PARTITION BY order_region, cust_country, order_state) AS geography_seen,
            min(line_no) OVER (PARTITION BY shipping_mode) AS mode_seen,
            min(line_no) OVER (PARTITION BY order_region) AS region_seen,
            min(line_no) OVER (PARTITION BY category_name) AS category_seen
        FROM clean_lines
    )
),
star_totals (table_name, n_rows, value_total, key_total) AS (
    SELECT table_name, count(fact_id),
        coalesce(sum(CASE metric
            WHEN 'sales' THEN sales_value WHEN 'profit' THEN profit_value ELSE shipping_delay
        END), 0),
        coalesce(sum(date_id + customer_key + product_key), 0)::BIGINT
    FROM metrics LEFT JOIN keyed_lines ON true GROUP BY table_name
    UNION ALL SELECT 'dim_date', count(DISTINCT date_id), NULL, NULL FROM keyed_lines
    UNION ALL SELECT 'dim_customer', count(DISTINCT customer_key), NULL, NULL FROM keyed_lines
    UNION ALL SELECT 'dim_product', count(DISTINCT product_key), NULL, NULL FROM keyed_lines
    UNION ALL SELECT 'dim_shipping_mode', count(DISTINCT shipping_mode_id), NULL, NULL FROM keyed_lines
    UNION ALL SELECT 'dim_geography', count(DISTINCT geography_id), NULL, NULL FROM keyed_lines
),
-- Each order item's last clean line in the export, and in the deliveries.
exported_items AS (
    SELECT * FROM clean_lines WHERE order_item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY line_no DESC) = 1
),
delivered_items AS (
    SELECT *, count(*) OVER (PARTITION BY order_item_id) AS n_versions
    FROM clean_updates WHERE order_item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY received_at DESC, line_no DESC) = 1
)
