WITH sold AS (
    SELECT product_id, 12 * year(order_ts) + month(order_ts) AS month, sales_value
    FROM clean_lines WHERE product_id IS NOT NULL
),
grid AS (
    SELECT product_id, unnest((SELECT generate_series(min(month), max(month)) FROM sold)) AS month
    FROM (SELECT DISTINCT product_id FROM sold)
),
months AS (
    SELECT product_id, month, coalesce(sum(sales_value), 0) AS sales
    FROM grid LEFT JOIN sold USING (product_id, month) GROUP BY ALL
),
products AS (
    SELECT product_id, round(sum(sales), 4) AS total_sales,
        IF(total_sales > 0, stddev_pop(sales) / avg(sales), NULL) AS variation
    FROM months GROUP BY product_id
),
ranked AS (
    SELECT product_id, total_sales,
        (sum(total_sales) OVER (ORDER BY total_sales DESC, product_id) - total_sales)
            / nullif(sum(total_sales) OVER (), 0) AS share_before,
        variation
    FROM products
)
SELECT *,
    CASE WHEN round(share_before, 9) < 0.8 THEN 'A' WHEN round(share_before, 9) < 0.95 THEN 'B' ELSE 'C' END
        AS value_class,
    CASE WHEN round(variation, 9) < 0.5 THEN 'X' WHEN round(variation, 9) < 1 THEN 'Y' ELSE 'Z' END AS steadiness_class
FROM ranked
