SELECT station_id, sample_datetime AS last_sample, freeway, direction_of_travel, district,
       lane_type AS station_type
FROM raw_readings
QUALIFY row_number() OVER (
    PARTITION BY station_id
    ORDER BY sample_datetime DESC, ingest_ts DESC, file_name DESC, file_row_number DESC) = 1
