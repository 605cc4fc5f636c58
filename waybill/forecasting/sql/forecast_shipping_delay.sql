SELECT step, x, label, predicted AS predicted_delay FROM forecasts WHERE metric = 'delay'
