WITH origins AS (
    SELECT o.metric, o.x AS last_x, o.y AS last_y, regr_slope(p.y, p.x) AS slope, regr_intercept(p.y, p.x) AS intercept
    FROM points o JOIN points p ON p.metric = o.metric AND p.x <= o.x WHERE o.x >= 1 GROUP BY ALL
),
errors AS (
    SELECT metric, (x - last_x)::INT AS step, intercept + slope * x - y AS miss, last_y - y AS naive
    FROM origins JOIN points USING (metric) WHERE x - last_x BETWEEN 1 AND 8
)
SELECT metric, step, count(*) AS n_forecasts, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse, avg(miss) AS bias,
    avg(abs(naive)) AS naive_mae
FROM errors GROUP BY ALL
