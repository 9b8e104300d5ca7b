WITH slow AS (
    SELECT station_id, sample_datetime AS t, min(avg_speed_mph) AS speed,
           lag(sample_datetime) OVER (PARTITION BY station_id ORDER BY sample_datetime) AS previous
    FROM raw_readings
    WHERE lane_type = 'ML' AND avg_speed_mph > 0 AND avg_speed_mph < 35
    GROUP BY station_id, sample_datetime
), numbered AS (
    SELECT *, count(*) FILTER (t > previous + INTERVAL 1 HOUR)
              OVER (PARTITION BY station_id ORDER BY t) AS spell
    FROM slow
)
SELECT station_id, min(t) AS start_time, max(t) AS end_time, count(*) AS slow_times,
       min(speed) AS min_speed_mph
FROM numbered
GROUP BY station_id, spell
HAVING count(*) >= 2
