-- raw_readings := readings_by_upload_day
SELECT * FROM hourly_facts_incremental
