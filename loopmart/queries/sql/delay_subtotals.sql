SELECT year,
       CASE grouping(region, district_sk, freeway)
            WHEN 7 THEN 'ALL' WHEN 3 THEN 'REGION' WHEN 1 THEN 'DISTRICT' ELSE 'FREEWAY' END AS level,
       region, district_sk, freeway, count(DISTINCT station_id) AS stations,
       sum(total_delay_veh_hours)::DECIMAL(26, 3) AS total_delay_veh_hours,
       sum(total_vmt)::DECIMAL(28, 3) AS total_vmt,
       sum(total_vht)::DECIMAL(28, 3) AS total_vht
FROM reported_days
GROUP BY year, ROLLUP (region, district_sk, freeway)
