-- One row per data line of both archives, with its fields and its first fault.
SELECT kind, file_name, upload_date, line_no, line_text,
       list(text ORDER BY field_no) AS texts, list(value ORDER BY field_no) AS numbers,
       min(field_no) FILTER (fault IS NOT NULL) AS first_fault,
       first(fault ORDER BY field_no) FILTER (fault IS NOT NULL) AS reason,
       try_strptime(regexp_extract(file_name, '\d{4}_\d\d_\d\d'), '%Y_%m_%d')::DATE AS name_date,
       first_fault IS NULL AND (kind = 'hourly' OR name_date IS NOT NULL) AS is_accepted
FROM line_fields
GROUP BY kind, file_name, upload_date, line_no, line_text
