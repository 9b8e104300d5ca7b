-- The most recently ingested copy of each station and time.
SELECT *, sample_datetime::DATE AS sample_date
FROM raw_readings_with_measures
QUALIFY row_number() OVER (
    PARTITION BY station_id, sample_datetime
    ORDER BY ingest_ts DESC, file_name DESC, file_row_number DESC) = 1
