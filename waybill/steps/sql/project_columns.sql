SELECT line_no, category_name, product_id, department, price FROM clean_lines
