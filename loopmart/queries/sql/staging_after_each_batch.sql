-- The whole staging table as it stands after each batch.
SELECT b.*, d.*
FROM (
    SELECT ingest_batch_id AS after_batch, max(ingest_ts) AS batch_ts,
           row_number() OVER (ORDER BY ingest_batch_id) AS batch_no
    FROM raw_readings
    GROUP BY ingest_batch_id
) b
JOIN batch_deliveries d ON d.ingest_batch_id <= b.after_batch
QUALIFY row_number() OVER (
    PARTITION BY after_batch, station_id, sample_datetime ORDER BY ingest_batch_id DESC) = 1
