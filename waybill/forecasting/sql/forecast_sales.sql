SELECT step, x, label, predicted AS predicted_sales FROM forecasts WHERE metric = 'sales'
