WITH RECURSIVE nodes AS (
    SELECT row_number() OVER (ORDER BY sample_datetime, station_id) AS id, station_id,
           sample_datetime AS t, delay_veh_hours, downstream_station_id
    FROM congested_facts
    LEFT JOIN downstream_links USING (station_id)
), touching(a, b) AS (
    SELECT a.id, b.id FROM nodes a
    JOIN nodes b ON a.station_id = b.station_id AND b.t > a.t AND b.t <= a.t + INTERVAL 1 HOUR
    UNION ALL
    SELECT a.id, b.id FROM nodes a JOIN nodes b ON a.downstream_station_id = b.station_id AND a.t = b.t
), reach(id, origin) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT b, origin FROM reach
    JOIN (SELECT a, b FROM touching UNION ALL SELECT b, a FROM touching) ON a = id AND origin < b
)
SELECT min(t) AS start_time, arg_min(station_id, id) AS first_station_id, max(t) AS end_time,
       count(DISTINCT station_id) AS stations, count(*) AS hourly_rows,
       sum(delay_veh_hours)::DECIMAL(24, 3) AS total_delay_veh_hours
FROM nodes
JOIN (SELECT id, min(origin) AS jam FROM reach GROUP BY id) USING (id)
GROUP BY jam
