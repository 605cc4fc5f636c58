SELECT line_no, column_name, raw_value, IF(raw_value IS NULL, 'missing', 'invalid') AS problem, line_dropped
FROM (
    SELECT line_no, order_ts IS NULL OR shipping_ts IS NULL AS line_dropped,
        unnest(['order_date', 'shipping_date', 'days_real', 'days_scheduled', 'sales_amount', 'order_profit'])
            AS column_name,
        unnest([order_date, shipping_date, r.days_real, r.days_scheduled, sales_amount, order_profit]) AS raw_value,
        unnest([epoch(order_ts), epoch(shipping_ts), s.days_real, s.days_scheduled, sales_value, profit_value])
            AS parsed
    FROM order_lines r JOIN staged_lines s USING (line_no)
)
WHERE parsed IS NULL
