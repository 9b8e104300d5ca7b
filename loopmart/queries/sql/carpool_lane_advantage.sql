WITH paces AS (
    SELECT freeway, direction_of_travel, district, sample_datetime, hour_sk,
           lane_type = 'ML' AS is_mainline, 60 * sum(length / avg_speed_mph) / sum(length) AS pace
    FROM (SELECT *, coalesce(station_length_mi, 0.5) AS length FROM counted_readings)
    WHERE lane_type IN ('ML', 'HV', 'HOV') AND avg_speed_mph > 0 AND length > 0
    GROUP BY ALL
)
SELECT freeway, direction_of_travel, district, year(sample_datetime)::INT AS year, peak_period,
       count(*) AS hours, avg(mainline.pace) AS mainline_min_per_mile,
       avg(carpool.pace) AS carpool_min_per_mile,
       avg(mainline.pace) - avg(carpool.pace) AS saved_min_per_mile
FROM paces mainline
JOIN paces carpool USING (freeway, direction_of_travel, district, sample_datetime, hour_sk)
JOIN day_hours USING (hour_sk)
WHERE mainline.is_mainline AND NOT carpool.is_mainline
GROUP BY ALL
