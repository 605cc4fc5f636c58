WITH days AS (
    SELECT product_id, sum(sales_value) AS y, row_number() OVER (PARTITION BY product_id ORDER BY order_day) - 1 AS x
    FROM clean_lines WHERE product_id IS NOT NULL AND sales_value IS NOT NULL GROUP BY product_id, order_day
),
lines AS (
    SELECT product_id, count(*) AS n, IF(count(*) = 1, 0, regr_slope(y, x)) AS slope,
        avg(y) - slope * avg(x) AS intercept
    FROM days GROUP BY product_id
)
SELECT product_id, step, n + step - 1 AS x, intercept + slope * x AS predicted_sales FROM lines, steps
