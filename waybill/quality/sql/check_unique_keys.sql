SELECT table_name, key_value, count(*) AS n_rows
FROM (
    SELECT 'date_file' AS table_name, id_date AS key_value FROM date_file
    UNION ALL SELECT file_name, fact_id FROM fact_rows JOIN metrics USING (metric)
)
GROUP BY ALL HAVING count(*) > 1
