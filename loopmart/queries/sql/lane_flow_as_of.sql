WITH peaks AS (
    SELECT station_id, sample_date,
           first(sample_datetime ORDER BY total_flow_veh DESC, sample_datetime) AS peak_time,
           max(total_flow_veh) AS peak_flow_veh
    FROM counted_readings
    WHERE total_flow_veh IS NOT NULL
    GROUP BY ALL
)
SELECT p.*, meta_effective_date, lane_count,
       CASE WHEN lane_count > 0 THEN peak_flow_veh / lane_count END AS peak_flow_per_lane
FROM peaks p
ASOF LEFT JOIN inventory_editions e ON e.station_id = p.station_id AND sample_date >= meta_effective_date
