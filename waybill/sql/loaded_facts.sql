-- The dates and facts that the warehouse accepts, their daily series, and the series' lines.
parsed_dates AS (
    SELECT *, CASE WHEN regexp_full_match(full_date, '\d{4}-\d\d?-\d\d?') AND full_date NOT LIKE '0000%'
        THEN try_strptime(full_date, '%Y-%m-%d')::DATE END AS parsed_date
    FROM date_file
),
loaded_dates AS (
    SELECT DISTINCT id_date AS date_id, parsed_date AS full_date FROM parsed_dates WHERE parsed_date IS NOT NULL
),
metrics (metric, table_name, file_name, section) AS (
    VALUES ('sales', 'fact_sales', 'sales_file', 'sales_prediction'),
        ('profit', 'fact_profit', 'profit_file', 'profit_prediction'),
        ('delay', 'fact_shipping', 'shipping_file', 'shipping_delay_prediction')
),
fact_rows (metric, fact_id, date_id, value, shipping_mode_id, order_region_id, category_id) AS (
    SELECT 'sales', id_sales, id_date, sales_value, shipping_mode_id, order_region_id, category_id FROM sales_file
    UNION ALL
    SELECT 'profit', id_profit, id_date, profit_value, shipping_mode_id, order_region_id, category_id FROM profit_file
    UNION ALL
    SELECT 'delay', id_shipping, id_date, shipping_delay, shipping_mode_id, order_region_id, NULL FROM shipping_file
),
loaded_facts AS (
    SELECT DISTINCT * FROM fact_rows JOIN loaded_dates USING (date_id) WHERE isfinite(value)
),
points AS (
    SELECT metric, full_date, count(*) AS n_facts, IF(metric = 'delay', avg(value), sum(value)) AS y,
        row_number() OVER (PARTITION BY metric ORDER BY full_date) - 1 AS x
    FROM loaded_facts GROUP BY metric, full_date
),
fits AS (
    SELECT metric, count(*) AS n, IF(count(*) = 1, 0, regr_slope(y, x)) AS slope, avg(y) - slope * avg(x) AS intercept
    FROM points GROUP BY metric
),
steps (step, label) AS (
    VALUES (1, 'Mar 2015'), (2, 'Apr 2015'), (3, 'Mar 2016'), (4, 'Apr 2016'),
        (5, 'Mar 2017'), (6, 'Apr 2017'), (7, 'Mar 2018'), (8, 'Apr 2018')
),
forecasts AS (
    SELECT metric, step, n + step - 1 AS x, label, intercept + slope * x AS predicted FROM fits, steps
),
key_figures AS (
    SELECT coalesce(sum(value) FILTER (metric = 'sales'), 0) AS total_sales,
        coalesce(sum(value) FILTER (metric = 'profit'), 0) AS total_profit,
        coalesce(avg(value) FILTER (metric = 'delay'), 0) AS avg_delay,
        count(*) FILTER (metric = 'delay') AS total_shipments,
        (SELECT coalesce(sum(predicted), 0) FROM forecasts WHERE metric = 'sales') AS total_sales_prediction,
        (SELECT coalesce(sum(predicted), 0) FROM forecasts WHERE metric = 'profit') AS total_profit_prediction,
        (SELECT coalesce(sum(predicted), 0) FROM forecasts WHERE metric = 'delay') AS total_delay_prediction
    FROM loaded_facts
)
