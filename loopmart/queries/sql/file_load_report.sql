SELECT kind, file_name, upload_date, count(line_no) AS rows_parsed,
       count(*) FILTER (is_accepted) AS rows_loaded,
       count(*) FILTER (NOT is_accepted) AS rows_rejected,
       min(line_no) FILTER (NOT is_accepted) AS first_error_line,
       CASE WHEN rows_rejected = 0 THEN 'LOADED' WHEN rows_loaded = 0 THEN 'LOAD_FAILED'
            ELSE 'PARTIALLY_LOADED' END AS status
FROM (
    SELECT 'hourly' AS kind, file_name, upload_date FROM hour_lines
    UNION
    SELECT 'meta', file_name, upload_date FROM meta_lines
)
LEFT JOIN judged_lines USING (kind, file_name, upload_date)
GROUP BY kind, file_name, upload_date
