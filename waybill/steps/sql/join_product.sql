SELECT line_no, category_name, product_id, department, price, product_key FROM keyed_lines
