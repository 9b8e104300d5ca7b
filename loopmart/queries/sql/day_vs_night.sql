SELECT full_date, year, month, day_name, is_weekend, district_sk, district_name, region,
       if(is_daylight_approx, 'DAYLIGHT', 'NIGHT') AS time_class,
       exact_mean(avg_speed_mph, 24, 8) AS avg_speed_mph,
       exact_mean(delay_min_per_veh, 26, 9) AS avg_delay_min_per_veh,
       sum(delay_veh_hours)::DECIMAL(24, 3) AS total_delay_veh_hours,
       sum(total_flow_veh)::DECIMAL(22, 2) AS total_flow_veh,
       count(*) AS hourly_rows
FROM reported_facts
GROUP BY ALL
