SELECT metric, step, n_days, n_facts, actual_total, predicted
FROM forecasts JOIN (
    SELECT metric, count(DISTINCT full_date) AS n_days, count(*) AS n_facts,
        IF(metric = 'delay', avg(value), sum(value)) AS actual_total
    FROM loaded_facts GROUP BY metric
) USING (metric)
