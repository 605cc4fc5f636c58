SELECT total_sales_prediction, total_profit_prediction, total_delay_prediction FROM key_figures
