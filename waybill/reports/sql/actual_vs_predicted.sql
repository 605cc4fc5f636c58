SELECT metric, x, strftime(full_date, '%b %Y') AS label, y AS actual, intercept + slope * x AS predicted
FROM points JOIN fits USING (metric)
UNION ALL SELECT metric, x, label, NULL, predicted FROM forecasts
