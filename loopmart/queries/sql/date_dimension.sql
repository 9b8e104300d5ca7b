SELECT c.*, count(r.station_id) AS raw_rows
FROM calendar_days c
LEFT JOIN raw_readings_with_measures r ON r.posted_date_sk = c.date_sk
GROUP BY ALL
