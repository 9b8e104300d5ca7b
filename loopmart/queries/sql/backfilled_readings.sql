SELECT * FROM readings_by_upload_day
WHERE file_name IN (SELECT file_name FROM backfilled_files WHERE kind = 'hourly')
