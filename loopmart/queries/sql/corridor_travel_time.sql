SELECT freeway, direction_of_travel, district, sample_datetime, count(*) AS stations,
       sum(length)::DECIMAL(18, 3) AS miles, 60 * sum(length / avg_speed_mph) AS travel_minutes,
       sum(length / avg_speed_mph) / sum(length / 65) AS travel_time_index
FROM (SELECT *, coalesce(station_length_mi, 0.5) AS length FROM counted_readings)
WHERE lane_type = 'ML' AND freeway IS NOT NULL AND direction_of_travel IS NOT NULL
  AND district IS NOT NULL AND avg_speed_mph > 0 AND length > 0
GROUP BY ALL
