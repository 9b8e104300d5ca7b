SELECT full_date, year, month_name, day_name, freeway_label, district_name, region,
       if(holiday_date IS NULL, 'NON_HOLIDAY', 'HOLIDAY') AS day_class,
       coalesce(holiday_name, '') AS holiday_name, is_travel_heavy IS TRUE AS is_travel_heavy,
       exact_mean(avg_speed_mph, 24, 8) AS avg_speed_mph,
       exact_mean(peak_hour_speed_mph, 24, 8) AS avg_peak_hour_speed_mph,
       sum(total_delay_veh_hours)::DECIMAL(26, 3) AS total_delay_veh_hours,
       sum(total_flow_veh)::DECIMAL(26, 2) AS total_flow_veh
FROM reported_days
LEFT JOIN holidays ON holiday_date = full_date
GROUP BY ALL
