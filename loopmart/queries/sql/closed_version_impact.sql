SELECT posted_date_sk // 10000 AS year, posted_date_sk // 100 % 100 AS month, district_sk,
       count(DISTINCT (station_id, version_no)) AS station_versions,
       count(DISTINCT station_id) AS stations,
       count(DISTINCT posted_date_sk) AS days_observed,
       coalesce(sum(total_delay_veh_hours), 0)::DECIMAL(26, 3) AS total_delay_veh_hours,
       coalesce(sum(total_delay_veh_hours) FILTER (NOT is_current), 0)::DECIMAL(26, 3)
           AS closed_delay_veh_hours
FROM daily_rollup_refresh
JOIN districts USING (district_sk)
JOIN station_history USING (station_id, version_no)
GROUP BY ALL
