-- raw_readings := backfilled_readings
SELECT y.*,
       (SELECT count(*) FROM meta_files_ingest JOIN backfilled_files b USING (file_name)
        WHERE kind = 'meta' AND b.year = y.year) AS meta_rows,
       (SELECT count(*) FROM raw_readings WHERE year(sample_datetime) = y.year) AS raw_rows,
       (SELECT count(*) FROM hourly_facts WHERE posted_date_sk // 10000 = y.year) AS hourly_rows,
       (SELECT count(*) FROM daily_rollup WHERE posted_date_sk // 10000 = y.year) AS daily_rows,
       (SELECT sum(delay_veh_hours)::DECIMAL(24, 3) FROM hourly_facts
        WHERE posted_date_sk // 10000 = y.year) AS total_delay_veh_hours
FROM (
    SELECT year, count(*) FILTER (kind = 'hourly') AS hour_files,
           count(*) FILTER (kind = 'meta') AS meta_files
    FROM backfilled_files
    GROUP BY year
) y
