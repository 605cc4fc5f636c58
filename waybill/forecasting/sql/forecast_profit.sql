SELECT step, x, label, predicted AS predicted_profit FROM forecasts WHERE metric = 'profit'
