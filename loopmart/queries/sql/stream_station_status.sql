WITH newest AS (
    SELECT *, min(sample_datetime) OVER (PARTITION BY station_id) AS first_sample
    FROM raw_readings
    WHERE sample_datetime <= ingest_ts
    QUALIFY row_number() OVER (
        PARTITION BY station_id
        ORDER BY sample_datetime DESC, ingest_ts DESC, file_name DESC, file_row_number DESC) = 1
)
SELECT station_id, first_sample, sample_datetime AS last_sample, district, district_name,
       total_flow_veh, avg_speed_mph,
       sample_datetime + INTERVAL 24 HOUR < max(sample_datetime) OVER () AS is_silent
FROM newest
LEFT JOIN districts ON district_sk = district
