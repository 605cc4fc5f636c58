SELECT * FROM key_figures
