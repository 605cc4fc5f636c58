SELECT line_no, days_real, (epoch(shipping_ts) - epoch(order_ts)) / 86400 AS days_elapsed, CASE
    WHEN shipping_ts < order_ts THEN 'ships_before_order'
    WHEN abs(days_elapsed - days_real) >= 1 THEN 'days_disagree'
END AS problem
FROM clean_lines WHERE problem IS NOT NULL
