SELECT line_no, order_ts, shipping_ts, days_real, days_scheduled, sales_value, profit_value, customer_id, segment,
    cust_city, order_state, cust_country, category_name, product_id, department, price, shipping_mode,
    order_region, shipping_delay, is_late, order_month
FROM staged_lines
