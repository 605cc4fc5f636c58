SELECT fact_id, date_id, customer_id, product_id, customer_key, product_key, sales_value, profit_value,
    shipping_delay, is_late
FROM keyed_lines
