SELECT line_no, fact_id FROM keyed_lines
