SELECT file_name, upload_date, line_no, first_fault AS field_no, reason, line_text
FROM judged_lines
WHERE kind = 'hourly' AND NOT is_accepted
