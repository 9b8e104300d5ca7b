-- raw_readings := readings_by_upload_day
SELECT * FROM daily_rollup_refresh
