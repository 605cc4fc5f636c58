SELECT (shipping_ts::DATE - age::INT)::TIMESTAMP AS window_start, shipping_mode, count(*) AS shipments,
    count(*) FILTER (is_late) AS late_shipments, avg(is_late::INT) AS late_rate, max(shipping_delay) AS max_delay
FROM clean_lines, range(7) ages (age) WHERE shipping_delay IS NOT NULL GROUP BY ALL
