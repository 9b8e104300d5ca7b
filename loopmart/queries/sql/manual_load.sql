-- raw_readings := readings_by_upload_day
WITH listed AS (
    SELECT * FROM meta_files_ingest
    QUALIFY row_number() OVER (
        PARTITION BY station_id
        ORDER BY meta_effective_date DESC, upload_date DESC, file_name DESC, line_no DESC) = 1
)
SELECT p.* EXCLUDE (last_sample), coalesce(station_name, 'Station ' || p.station_id) AS station_name,
       lane_count, latitude, longitude,
       (SELECT count(*) FROM hourly_facts f WHERE f.station_id = p.station_id) AS hourly_rows,
       (SELECT count(*) FROM daily_rollup d WHERE d.station_id = p.station_id) AS daily_rows,
       (SELECT sum(delay_veh_hours)::DECIMAL(24, 3) FROM hourly_facts f
        WHERE f.station_id = p.station_id) AS total_delay_veh_hours
FROM station_profiles p
LEFT JOIN listed USING (station_id)
