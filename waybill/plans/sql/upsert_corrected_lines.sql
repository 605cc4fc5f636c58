SELECT order_item_id, change, line_no AS source_line_no, received_at, order_ts, customer_id, product_id,
    sales_value, profit_value, shipping_delay, is_late
FROM (
    SELECT *, 'kept' AS change FROM exported_items ANTI JOIN delivered_items USING (order_item_id)
    UNION ALL BY NAME
    SELECT *, IF(order_item_id IN (SELECT order_item_id FROM exported_items), 'updated', 'inserted') AS change
    FROM delivered_items
)
