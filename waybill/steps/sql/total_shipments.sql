SELECT total_shipments FROM key_figures
