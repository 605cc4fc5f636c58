SELECT s.order_month, count(*) AS raw_lines, count(*) - count(c.line_no) AS dropped_lines,
    count(c.line_no) AS star_facts,
    count(c.sales_value) AS sales_facts, count(c.profit_value) AS profit_facts,
    count(c.shipping_delay) AS shipping_facts,
    coalesce(sum(s.sales_value) FILTER (c.line_no IS NULL), 0) AS dropped_sales,
    coalesce(sum(c.sales_value), 0) AS kept_sales
FROM staged_lines s LEFT JOIN clean_lines c ON c.line_no = s.line_no GROUP BY s.order_month
