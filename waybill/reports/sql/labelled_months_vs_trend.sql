WITH days AS (
    SELECT metric, strftime(full_date, '%b %Y') AS label, y, intercept + slope * x AS line
    FROM points JOIN fits USING (metric)
)
SELECT metric, label, count(y) AS n_days, IF(metric = 'delay', avg(y), sum(y)) AS actual,
    IF(metric = 'delay', avg(line), sum(line)) AS fitted
FROM (SELECT metric, label FROM metrics, steps) LEFT JOIN days USING (metric, label) GROUP BY metric, label
