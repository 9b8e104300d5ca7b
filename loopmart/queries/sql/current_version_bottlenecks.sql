SELECT station_id, version_no, coalesce(m.station_name, 'Station ' || station_id) AS station_name,
       v.freeway, v.direction_of_travel, district_name, region, posted_date_sk // 10000 AS year,
       count(*) AS days_observed,
       exact_mean(avg_speed_mph, 24, 8) AS avg_speed_mph,
       sum(total_delay_veh_hours)::DECIMAL(26, 3) AS sum_delay_veh_hours,
       sum(total_flow_veh)::DECIMAL(26, 2) AS sum_total_flow_veh
FROM daily_rollup_refresh
JOIN districts USING (district_sk)
JOIN station_history v USING (station_id, version_no)
LEFT JOIN station_metadata_latest m USING (station_id)
WHERE v.is_current AND v.station_type = 'ML' AND total_delay_veh_hours IS NOT NULL
GROUP BY ALL
HAVING days_observed >= 10
