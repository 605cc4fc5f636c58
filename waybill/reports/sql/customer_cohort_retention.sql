WITH joined AS (
    SELECT *, min(order_ts) OVER (PARTITION BY customer_id) AS first_ts, strftime(first_ts, '%Y-%m') AS cohort_month
    FROM clean_lines WHERE customer_id IS NOT NULL
),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS size FROM joined GROUP BY ALL)
SELECT cohort_month, date_diff('month', first_ts, order_ts)::INT AS months_later,
    count(DISTINCT customer_id) AS n_customers, coalesce(sum(sales_value), 0) AS total_sales,
    n_customers / any_value(size) AS retention
FROM joined JOIN sizes USING (cohort_month) GROUP BY cohort_month, months_later
