WITH listed (table_name, member_id, member_name) AS (
    SELECT 'category_lookup', category_name_id, category_name FROM category_lookup
    UNION ALL SELECT 'region_lookup', order_region_id, order_region_name FROM region_lookup
    UNION ALL SELECT 'mode_lookup', shipping_mode_id, shipping_mode_name FROM mode_lookup
),
seen (table_name, member_name, line_no) AS (
    SELECT 'category_lookup', category_name, min(line_no) FROM clean_lines GROUP BY category_name
    UNION ALL SELECT 'region_lookup', order_region, min(line_no) FROM clean_lines GROUP BY order_region
    UNION ALL SELECT 'mode_lookup', shipping_mode, min(line_no) FROM clean_lines GROUP BY shipping_mode
)
SELECT *, false AS is_new FROM listed
UNION ALL
SELECT table_name, (SELECT coalesce(max(member_id), 0) FROM listed WHERE listed.table_name = seen.table_name)
    + row_number() OVER (PARTITION BY table_name ORDER BY line_no), member_name, true
FROM seen ANTI JOIN listed USING (table_name, member_name) WHERE member_name IS NOT NULL
