SELECT d.* REPLACE (
           m.county_id AS county_id, m.city_id AS city_id, m.state_pm AS state_pm,
           m.abs_pm AS abs_pm, m.latitude AS latitude, m.longitude AS longitude,
           m.length_mi AS length_mi, m.lane_count AS lane_count,
           coalesce(m.station_name, d.station_name) AS station_name)
FROM station_dim d
JOIN station_metadata_latest m ON m.station_id = d.station_nk AND d.is_current
UNION ALL
SELECT d.*
FROM station_dim d
ANTI JOIN station_metadata_latest m ON m.station_id = d.station_nk AND d.is_current
