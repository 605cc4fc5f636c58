WITH shipped AS (
    SELECT [shipping_mode_id, order_region_id] AS route, value AS y, max(full_date) OVER () AS last_date,
        full_date - last_date AS x
    FROM loaded_facts WHERE metric = 'delay'
),
lines AS (
    SELECT route, count(*) AS n, IF(min(x) = max(x), 0, regr_slope(y, x)) AS slope, avg(y) - slope * avg(x) AS intercept
    FROM shipped GROUP BY route
),
spreads AS (
    SELECT route, last_date, n, slope, intercept, sum(pow(y - intercept - slope * x, 2)) AS squares
    FROM shipped JOIN lines USING (route) GROUP BY ALL
)
SELECT route[1] AS shipping_mode_id, route[2] AS order_region_id, last_date + step AS forecast_date, n AS shipments,
    intercept + slope * step AS predicted_delay, IF(n >= 3, sqrt(squares / (n - 2)), NULL) AS residual_sd
FROM spreads, steps
