WITH days AS (
    SELECT [order_region] AS region, order_day, sum(sales_value) AS y,
        row_number() OVER (PARTITION BY order_region ORDER BY order_day) - 1 AS x
    FROM clean_lines WHERE sales_value IS NOT NULL GROUP BY order_region, order_day
),
lines AS (
    SELECT region, count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM days GROUP BY region HAVING count(*) >= 3
),
scored AS (
    SELECT *, intercept + slope * x AS line, sqrt(sum(pow(y - line, 2)) OVER (PARTITION BY region) / (n - 2)) AS spread
    FROM days JOIN lines USING (region)
)
SELECT region[1] AS order_region, order_day AS full_date, y AS actual_sales, line AS fitted_sales,
    (y - line) / spread AS score
FROM scored WHERE spread >= 0.005 AND abs(y - line) > 3 * spread
