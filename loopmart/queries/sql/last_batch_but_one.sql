-- One row, which is null if there are fewer than two batches.
SELECT max(ingest_batch_id) AS withdrawn_id
FROM raw_readings
WHERE ingest_batch_id < (SELECT max(ingest_batch_id) FROM raw_readings)
