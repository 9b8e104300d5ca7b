SELECT day(full_date)::INT AS day_of_month, time_class,
       sum(total_delay_veh_hours)::DECIMAL(30, 3) AS total_delay_veh_hours
FROM day_vs_night
GROUP BY ALL
