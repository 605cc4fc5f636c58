WITH versions (order_month, sales_value, counts_before, counts_after) AS (
    SELECT order_month, sales_value, true, order_item_id NOT IN (SELECT order_item_id FROM delivered_items)
    FROM exported_items
    UNION ALL SELECT order_month, sales_value, false, true FROM delivered_items
)
SELECT order_month, count(*) FILTER (counts_before) AS items_before, count(*) FILTER (counts_after) AS items_after,
    coalesce(sum(sales_value) FILTER (counts_before), 0) AS sales_before,
    coalesce(sum(sales_value) FILTER (counts_after), 0) AS sales_after,
    bool_or(counts_before <> counts_after) AS restated
FROM versions GROUP BY order_month
