-- The accepted hourly lines as raw staging, with one batch per upload day.
SELECT strftime(upload_date, '%Y%m%d') AS ingest_batch_id, upload_date::TIMESTAMP AS ingest_ts,
       * EXCLUDE (upload_date)
FROM hourly_files_ingest
