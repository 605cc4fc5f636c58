SELECT order_item_id, line_no AS source_line_no, received_at, order_ts, sales_value, profit_value, shipping_delay,
    n_versions
FROM delivered_items
