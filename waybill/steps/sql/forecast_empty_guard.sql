SELECT metric, coalesce(n, 0)::INT AS n_historical, IF(n IS NULL, 0, 8) AS n_predicted
FROM metrics LEFT JOIN fits USING (metric)
