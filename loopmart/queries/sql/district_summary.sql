SELECT year, month, month_name, district_sk, district_name, region,
       count(DISTINCT station_id) AS stations_observed,
       count(DISTINCT full_date) AS days_observed,
       exact_mean(avg_speed_mph, 24, 8) AS avg_speed_mph,
       sum(total_delay_veh_hours)::DECIMAL(26, 3) AS total_delay_veh_hours,
       sum(total_flow_veh)::DECIMAL(26, 2) AS total_flow_veh,
       sum(total_vmt)::DECIMAL(28, 3) AS total_vmt
FROM reported_days
GROUP BY ALL
