WITH cells AS (
    SELECT freeway_label, hour_sk, count(*) AS hourly_rows, avg(avg_speed_mph) AS avg_speed_mph,
           avg(delay_min_per_veh) AS avg_delay_min_per_veh,
           sum(delay_veh_hours)::DECIMAL(24, 3) AS total_delay_veh_hours
    FROM reported_facts
    GROUP BY ALL
)
SELECT *, coalesce(total_delay_veh_hours, 0) > 0 AND hour_sk = first(hour_sk) OVER (
              PARTITION BY freeway_label ORDER BY total_delay_veh_hours DESC NULLS LAST, hour_sk
          ) AS is_worst_hour
FROM cells
