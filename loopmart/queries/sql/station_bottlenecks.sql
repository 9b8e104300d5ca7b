SELECT station_id, coalesce(m.station_name, 'Station ' || station_id) AS station_name, p.freeway,
       p.direction_of_travel, p.station_type, lane_count, latitude, longitude, district_name, region,
       year, count(*) AS days_observed,
       exact_mean(avg_speed_mph, 24, 8) AS avg_speed_mph,
       exact_mean(peak_hour_speed_mph, 24, 8) AS avg_peak_hour_speed_mph,
       exact_mean(total_delay_veh_hours, 32, 9) AS avg_daily_delay_veh_hours,
       sum(total_delay_veh_hours)::DECIMAL(26, 3) AS sum_delay_veh_hours,
       sum(total_flow_veh)::DECIMAL(26, 2) AS sum_total_flow_veh
FROM reported_days
JOIN station_profiles p USING (station_id)
LEFT JOIN station_metadata_latest m USING (station_id)
WHERE p.station_type = 'ML' AND total_delay_veh_hours IS NOT NULL
GROUP BY ALL
HAVING days_observed >= 10
