WITH classed AS (
    SELECT f.*, if(s.district IS NULL, is_daylight_approx,
                   60 * hour_sk + 30 BETWEEN sunrise_minute AND sunset_minute - 1) AS is_daylight
    FROM reported_facts f
    LEFT JOIN sun_times s ON s.district = district_sk AND month_no = month AND day_no = day_of_month
    WHERE year <> 1900
)
SELECT district_sk, year, month, if(is_daylight, 'DAYLIGHT', 'NIGHT') AS time_class,
       count(*) AS hourly_rows,
       count(*) FILTER (is_daylight <> is_daylight_approx) AS reclassified_rows,
       avg(avg_speed_mph) AS avg_speed_mph,
       sum(delay_veh_hours)::DECIMAL(24, 3) AS total_delay_veh_hours
FROM classed
GROUP BY ALL
