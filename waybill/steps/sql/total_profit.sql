SELECT total_profit FROM key_figures
