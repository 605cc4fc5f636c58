SELECT total_sales FROM key_figures
