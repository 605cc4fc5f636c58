SELECT DISTINCT shipping_mode AS shipping_mode_name, shipping_mode_id FROM keyed_lines
