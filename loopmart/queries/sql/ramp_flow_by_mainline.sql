WITH attached AS (
    SELECT ramp.station_id, ramp.station_type,
           first(main.station_id ORDER BY abs(main.abs_pm - ramp.abs_pm), main.station_id)
               AS mainline_station_id
    FROM station_metadata_latest ramp
    JOIN station_metadata_latest main USING (freeway, direction_of_travel)
    WHERE ramp.station_type IN ('OR', 'FR') AND main.station_type = 'ML'
      AND abs(main.abs_pm - ramp.abs_pm) <= 1
    GROUP BY ALL
)
SELECT mainline_station_id, sample_date, count(DISTINCT station_id) AS ramps,
       coalesce(sum(total_flow_veh) FILTER (station_type = 'OR'), 0)::DECIMAL(22, 2) AS on_flow_veh,
       coalesce(sum(total_flow_veh) FILTER (station_type = 'FR'), 0)::DECIMAL(22, 2) AS off_flow_veh
FROM counted_readings
JOIN attached USING (station_id)
GROUP BY ALL
