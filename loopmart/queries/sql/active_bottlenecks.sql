WITH pairs AS (
    SELECT own.*, downstream_station_id, ahead.avg_speed_mph - own.avg_speed_mph AS gain,
           own.avg_speed_mph < 35 AND gain >= 20 AS is_active
    FROM hourly_facts own
    JOIN downstream_links USING (station_id)
    JOIN hourly_facts ahead
      ON ahead.station_id = downstream_station_id AND ahead.sample_datetime = own.sample_datetime
    WHERE own.avg_speed_mph > 0 AND ahead.avg_speed_mph > 0
)
SELECT station_id, year(sample_datetime)::INT AS year, downstream_station_id,
       count(*) AS paired_hours, count(*) FILTER (is_active) AS active_hours,
       count(DISTINCT sample_datetime::DATE) FILTER (is_active) AS active_days,
       avg(gain) FILTER (is_active) AS avg_speed_gain_mph,
       (sum(delay_veh_hours) FILTER (is_active))::DECIMAL(24, 3) AS delay_veh_hours
FROM pairs
GROUP BY ALL
HAVING active_hours > 0
