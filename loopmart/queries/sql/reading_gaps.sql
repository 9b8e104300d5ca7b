WITH hours AS (
    SELECT DISTINCT station_id, date_trunc('hour', sample_datetime) AS h
    FROM raw_readings
    WHERE year(sample_datetime) BETWEEN 2015 AND 2030
), gaps AS (
    SELECT station_id, h + INTERVAL 1 HOUR AS gap_start,
           lead(h) OVER (PARTITION BY station_id ORDER BY h) - INTERVAL 1 HOUR AS gap_end
    FROM hours
    QUALIFY gap_start <= gap_end
)
SELECT *, date_diff('hour', gap_start, gap_end) + 1 AS missing_hours,
       NOT EXISTS (SELECT 1 FROM (SELECT DISTINCT h FROM hours) WHERE h BETWEEN gap_start AND gap_end)
           AS is_network_gap
FROM gaps
