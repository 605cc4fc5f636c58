SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS record_no,
    * EXCLUDE (file_name, line_no)
FROM records
