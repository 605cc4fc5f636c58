SELECT metric, step, x, label FROM forecasts
