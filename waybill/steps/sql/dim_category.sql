SELECT DISTINCT category_name, category_id AS category_name_id FROM keyed_lines
