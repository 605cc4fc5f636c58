SELECT 'summary_stats' AS section, field, 0 AS position, NULL::VARCHAR AS text_value, number_value
FROM (UNPIVOT (SELECT COLUMNS(*)::DOUBLE FROM key_figures) ON COLUMNS(*) INTO NAME field VALUE number_value)
UNION ALL SELECT section, 'historical_months', x::INT, strftime(full_date, '%b %Y'), NULL
FROM points JOIN metrics USING (metric)
UNION ALL SELECT section, 'historical_' || metric, x::INT, NULL, y FROM points JOIN metrics USING (metric)
UNION ALL SELECT section, 'predicted_months', step - 1, label, NULL FROM forecasts JOIN metrics USING (metric)
UNION ALL SELECT section, 'predicted_' || metric, step - 1, NULL, predicted FROM forecasts JOIN metrics USING (metric)
