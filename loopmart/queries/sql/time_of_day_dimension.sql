SELECT h.*, count(r.station_id) AS raw_rows
FROM day_hours h
LEFT JOIN raw_readings r ON hour(r.sample_datetime) = h.hour_sk
GROUP BY ALL
