SELECT station_id, freeway, direction_of_travel, abs_pm, row_number() OVER w AS position_no,
       abs(lead(abs_pm) OVER w - abs_pm)::DECIMAL(9, 3) AS gap_mi,
       CASE WHEN gap_mi <= 2 THEN lead(station_id) OVER w END AS downstream_station_id
FROM station_metadata_latest
JOIN (VALUES ('N', 1), ('E', 1), ('S', -1), ('W', -1)) d(direction_of_travel, sense)
     USING (direction_of_travel)
WHERE station_type = 'ML' AND freeway IS NOT NULL AND abs_pm IS NOT NULL
WINDOW w AS (PARTITION BY freeway, direction_of_travel ORDER BY sense * abs_pm, sense * station_id)
