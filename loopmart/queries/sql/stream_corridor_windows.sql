SELECT freeway, direction_of_travel,
       date_trunc('hour', sample_datetime) - to_hours(back) AS window_start,
       date_trunc('hour', sample_datetime) + to_hours(3 - back) AS window_end,
       count(DISTINCT station_id) AS stations,
       count(DISTINCT station_id) FILTER (avg_speed_mph < 35) AS congested_stations,
       min(avg_speed_mph) AS min_speed_mph
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM raw_readings)
WHERE freeway IS NOT NULL AND direction_of_travel IS NOT NULL AND avg_speed_mph > 0
GROUP BY ALL
