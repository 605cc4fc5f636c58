WITH placed AS (
    SELECT *, [category_name] AS category, date_trunc('month', min(order_ts) OVER ()) AS opens,
        date_diff('month', opens, order_ts) AS x
    FROM clean_lines
),
grid AS (
    SELECT category, opens, unnest(range((SELECT max(x) + 1 FROM placed))) AS x
    FROM (SELECT DISTINCT category, opens FROM placed)
),
months AS (
    SELECT category, opens, x, coalesce(sum(sales_value), 0) AS sales, coalesce(sum(profit_value), 0) AS profit
    FROM grid LEFT JOIN placed USING (category, opens, x) GROUP BY ALL
)
SELECT category[1] AS category_name, strftime(opens + to_months((max(x) + step)::INT), '%Y-%m') AS forecast_month,
    avg(sales) + IF(count(*) = 1, 0, regr_slope(sales, x)) * (max(x) + step - avg(x)) AS predicted_sales,
    avg(profit) + IF(count(*) = 1, 0, regr_slope(profit, x)) * (max(x) + step - avg(x)) AS predicted_profit
FROM months, steps GROUP BY category, opens, step
