SELECT is_weekend, time_class,
       sum(avg_delay_min_per_veh)::DECIMAL(32, 9) AS sum_avg_delay_min_per_veh
FROM day_vs_night
GROUP BY ALL
