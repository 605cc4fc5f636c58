-- New members are keyed in delivery order, as they are when all deliveries are taken in that order.
SELECT customer_id, segment, cust_city AS city, order_state AS state, cust_country AS country,
    row_number() OVER (ORDER BY min(place)) AS customer_key, count(received_at) = count(*) AS is_new,
    count(received_at) AS streamed_lines
FROM (
    SELECT *, row_number() OVER (ORDER BY received_at NULLS FIRST, line_no) AS place
    FROM (SELECT * FROM clean_lines UNION ALL BY NAME SELECT * FROM clean_updates)
)
GROUP BY customer_id, segment, cust_city, order_state, cust_country
