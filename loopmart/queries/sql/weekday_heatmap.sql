SELECT day_name,
       (sum(avg_delay_min_per_veh) FILTER (time_class = 'DAYLIGHT'))::DECIMAL(32, 9) AS daylight,
       (sum(avg_delay_min_per_veh) FILTER (time_class = 'NIGHT'))::DECIMAL(32, 9) AS night
FROM day_vs_night
GROUP BY ALL
