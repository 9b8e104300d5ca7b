-- The stations that the inventory places on the map.
SELECT station_id, latitude, longitude
FROM station_metadata_latest
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  AND NOT (latitude = 0 AND longitude = 0)
