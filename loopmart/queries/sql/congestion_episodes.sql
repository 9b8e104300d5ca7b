WITH steps AS (
    SELECT *, lag(sample_datetime) OVER (PARTITION BY station_id ORDER BY sample_datetime) AS previous
    FROM congested_facts
), numbered AS (
    SELECT *, count(*) FILTER (sample_datetime > previous + INTERVAL 1 HOUR)
              OVER (PARTITION BY station_id ORDER BY sample_datetime) AS episode
    FROM steps
)
SELECT station_id, min(sample_datetime) AS start_time, max(sample_datetime) AS end_time,
       count(*) AS hourly_rows, min(avg_speed_mph) AS min_speed_mph,
       first(sample_datetime ORDER BY avg_speed_mph, sample_datetime) AS worst_time,
       sum(delay_veh_hours)::DECIMAL(24, 3) AS total_delay_veh_hours
FROM numbered
GROUP BY station_id, episode
