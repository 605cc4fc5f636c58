WITH items AS (
    SELECT DISTINCT customer_id, order_ts, product_id FROM clean_lines
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM items)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_orders, a.n AS orders_a, b.n AS orders_b,
    count(*) * (SELECT count(DISTINCT (customer_id, order_ts)) FROM items) / (a.n * b.n) AS lift
FROM counted a JOIN counted b USING (customer_id, order_ts)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.n, b.n HAVING count(*) >= 2
