SELECT order_month, was_late, count(*) AS n_orders, count(gap) AS n_reordered, avg(gap) AS avg_gap_days
FROM (
    SELECT order_month, bool_or(is_late) AS was_late,
        (epoch(lead(order_ts) OVER (PARTITION BY customer_id ORDER BY order_ts)) - epoch(order_ts)) / 86400 AS gap
    FROM clean_lines WHERE customer_id IS NOT NULL GROUP BY customer_id, order_ts, order_month
)
GROUP BY ALL
