WITH profiles AS (
    SELECT station_id, freeway, direction_of_travel, district, lane_type, after_batch, batch_ts,
           [coalesce(freeway, -1)::VARCHAR, coalesce(direction_of_travel, ''),
            coalesce(district, -1)::VARCHAR, coalesce(lane_type, '')] AS tracked
    FROM staging_after_each_batch
    QUALIFY sample_datetime = max(sample_datetime) OVER (PARTITION BY station_id, after_batch)
), changes AS (
    SELECT * FROM profiles
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY station_id ORDER BY after_batch)
)
SELECT station_id, (row_number() OVER w)::INT AS version_no, freeway, direction_of_travel, district,
       lane_type AS station_type, after_batch AS opened_batch_id, batch_ts AS effective_from,
       lead(batch_ts) OVER w AS effective_to, lead(batch_ts) OVER w IS NULL AS is_current
FROM changes
WINDOW w AS (PARTITION BY station_id ORDER BY after_batch)
