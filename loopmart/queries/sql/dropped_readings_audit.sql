WITH copies AS (
    SELECT *, row_number() OVER (
        PARTITION BY station_id, sample_datetime
        ORDER BY ingest_ts DESC, file_name DESC, file_row_number DESC) AS copy_no
    FROM raw_readings
)
SELECT ingest_batch_id,
       CASE WHEN copy_no > 1 THEN 'SUPERSEDED'
            WHEN r.freeway IS NULL OR r.direction_of_travel IS NULL THEN 'NO_FREEWAY'
            WHEN f.posted_date_sk IS NULL THEN 'UNKNOWN_FREEWAY'
            WHEN district_name IS NULL THEN 'UNKNOWN_DISTRICT'
            WHEN f.posted_date_sk = 19000101 THEN 'OUTSIDE_CALENDAR'
            ELSE 'REPORTED' END AS fate,
       count(*) AS raw_rows, count(DISTINCT station_id) AS stations,
       sum(r.total_flow_veh)::DECIMAL(22, 2) AS total_flow_veh
FROM copies r
LEFT JOIN hourly_facts f USING (station_id, sample_datetime)
LEFT JOIN districts USING (district_sk)
GROUP BY ALL
