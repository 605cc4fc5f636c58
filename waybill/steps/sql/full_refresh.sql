SELECT * FROM star_totals UNION ALL SELECT 'staging', count(*), NULL, NULL FROM order_lines
