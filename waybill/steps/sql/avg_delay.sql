SELECT avg_delay FROM key_figures
