SELECT district_sk, posted_date_sk, hour_sk, count(*) AS hourly_rows,
       count(DISTINCT station_id) AS stations,
       exact_mean(avg_speed_mph, 24, 8) AS avg_speed_mph,
       sum(delay_veh_hours)::DECIMAL(24, 3) AS total_delay_veh_hours,
       sum(total_flow_veh)::DECIMAL(22, 2) AS total_flow_veh
FROM hourly_facts
WHERE posted_date_sk BETWEEN 20221201 AND 20221231 AND district_sk IN (7, 11)
GROUP BY ALL
