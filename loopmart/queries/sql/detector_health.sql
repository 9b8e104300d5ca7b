SELECT station_id, sample_date, count(*) AS readings, avg(pct_observed) AS avg_pct_observed,
       CASE WHEN coalesce(max(total_flow_veh), 0) <= 0 THEN 'DEAD'
            WHEN min(total_flow_veh) < 0 OR min(avg_occupancy) < 0 OR min(avg_speed_mph) < 0
              OR max(avg_occupancy) > 1 OR max(avg_speed_mph) > 100 THEN 'IMPLAUSIBLE'
            WHEN max(alike) FILTER (total_flow_veh > 0) >= 6 THEN 'STUCK'
            WHEN count(pct_observed) = 0 OR sum(pct_observed - 50) < 0 THEN 'LOW_OBSERVED'
            WHEN count(DISTINCT hour_sk) < 24 THEN 'INCOMPLETE'
            ELSE 'GOOD' END AS status
FROM (
    SELECT *, count(avg_occupancy) OVER (
        PARTITION BY station_id, sample_date, total_flow_veh, avg_occupancy) AS alike
    FROM counted_readings
)
GROUP BY station_id, sample_date
