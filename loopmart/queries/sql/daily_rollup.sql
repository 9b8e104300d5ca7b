SELECT station_id, freeway, direction_of_travel, district_sk, posted_date_sk,
       count(*) AS hours_observed,
       TRY_CAST(sum(total_flow_veh) AS DECIMAL(14, 2)) AS total_flow_veh,
       exact_mean(avg_occupancy, 8, 6) AS avg_occupancy,
       exact_mean(avg_speed_mph, 6, 2) AS avg_speed_mph,
       min(avg_speed_mph) AS peak_hour_speed_mph,
       TRY_CAST(sum(delay_veh_hours) AS DECIMAL(14, 3)) AS total_delay_veh_hours,
       TRY_CAST(sum(vmt) AS DECIMAL(16, 3)) AS total_vmt,
       TRY_CAST(sum(vht) AS DECIMAL(16, 3)) AS total_vht
FROM hourly_facts
GROUP BY ALL
