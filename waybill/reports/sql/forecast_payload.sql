SELECT metric,
    ARRAY(SELECT strftime(full_date, '%b %Y') FROM points p WHERE p.metric = m.metric ORDER BY x) AS historical_months,
    ARRAY(SELECT y FROM points p WHERE p.metric = m.metric ORDER BY x) AS historical_values,
    ARRAY(SELECT label FROM forecasts f WHERE f.metric = m.metric ORDER BY step) AS predicted_months,
    ARRAY(SELECT predicted FROM forecasts f WHERE f.metric = m.metric ORDER BY step) AS predicted_values
FROM metrics m
