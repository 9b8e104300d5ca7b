WITH links AS (
    SELECT *, CASE WHEN direction_of_travel IN ('N', 'E') THEN 1 ELSE -1 END AS heading
    FROM downstream_links
    WHERE downstream_station_id IS NOT NULL
), members AS (
    SELECT station_id AS link_id, station_id, 'up' AS part FROM links
    UNION ALL
    SELECT station_id, downstream_station_id, 'down' FROM links
    UNION ALL
    SELECT l.station_id, r.station_id, r.station_type
    FROM links l
    JOIN station_metadata_latest r USING (freeway, direction_of_travel)
    WHERE r.station_type IN ('OR', 'FR')
      AND (r.abs_pm - l.abs_pm) * heading > 0 AND (r.abs_pm - l.abs_pm) * heading <= gap_mi
), usable AS (
    SELECT link_id, part, ramps, sample_date, total_flow_veh,
           count(*) OVER (PARTITION BY link_id, sample_datetime) = ramps + 2 AS is_shared
    FROM (SELECT *, count(*) OVER (PARTITION BY link_id) - 2 AS ramps FROM members)
    JOIN counted_readings USING (station_id)
    WHERE total_flow_veh >= 0
), days AS (
    SELECT station_id, sample_date, downstream_station_id, ramps,
           count(*) FILTER (is_shared AND part = 'up') AS shared_hours,
           sum(if(is_shared AND part = 'up', total_flow_veh, 0))::DECIMAL(22, 2) AS upstream_flow_veh,
           sum(if(is_shared AND part = 'OR', total_flow_veh, 0))::DECIMAL(22, 2) AS on_flow_veh,
           sum(if(is_shared AND part = 'FR', total_flow_veh, 0))::DECIMAL(22, 2) AS off_flow_veh,
           sum(if(is_shared AND part = 'down', total_flow_veh, 0))::DECIMAL(22, 2)
               AS downstream_flow_veh
    FROM usable
    JOIN links ON station_id = link_id
    GROUP BY station_id, sample_date, downstream_station_id, ramps
    HAVING bool_or(part IN ('up', 'down'))
)
SELECT *,
       if(shared_hours > 0, downstream_flow_veh + off_flow_veh - upstream_flow_veh - on_flow_veh,
          NULL)::DECIMAL(24, 2) AS imbalance_veh,
       abs(imbalance_veh) * 10 <= upstream_flow_veh + on_flow_veh AS is_balanced
FROM days
