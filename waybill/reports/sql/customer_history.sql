WITH flagged AS (
    SELECT *, [segment, cust_city, cust_country] IS DISTINCT FROM
        lag([segment, cust_city, cust_country]) OVER (PARTITION BY customer_id ORDER BY order_ts, line_no) AS changed
    FROM clean_lines WHERE customer_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY customer_id ORDER BY order_ts, line_no) AS version
    FROM flagged
)
SELECT customer_id, version, segment, cust_city AS city, cust_country AS country, min(order_ts) AS valid_from,
    lead(min(order_ts)) OVER (PARTITION BY customer_id ORDER BY version) AS valid_to, count(*) AS n_lines
FROM numbered GROUP BY customer_id, version, segment, cust_city, cust_country
