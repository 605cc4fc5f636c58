SELECT metric,
    ARRAY(SELECT strftime(full_date, '%b %Y') FROM points p WHERE p.metric = m.metric ORDER BY x) AS historical_months,
    ARRAY(SELECT y FROM points p WHERE p.metric = m.metric ORDER BY x) AS historical_values
FROM metrics m
