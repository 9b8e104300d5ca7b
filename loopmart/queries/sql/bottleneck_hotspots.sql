WITH RECURSIVE hot AS (
    SELECT year, station_id, radians(latitude) AS lat, radians(longitude) AS lon,
           sum(sum_delay_veh_hours)::DECIMAL(30, 3) AS delay_veh_hours
    FROM station_bottlenecks
    SEMI JOIN positioned_stations USING (station_id)
    GROUP BY ALL
    HAVING max(avg_daily_delay_veh_hours) >= 50
), near AS (
    SELECT year, a.station_id, b.station_id AS neighbour
    FROM hot a JOIN hot b USING (year)
    WHERE 2 * 3958.8 * asin(sqrt(least(1,
        sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))) <= 1
), reach(year, station_id, origin) AS (
    SELECT year, station_id, station_id FROM hot
    UNION
    SELECT year, neighbour, origin FROM reach JOIN near USING (year, station_id)
)
SELECT year, station_id, delay_veh_hours, hotspot_id, count(*) OVER w AS hotspot_stations,
       (sum(delay_veh_hours) OVER w)::DECIMAL(30, 3) AS hotspot_delay_veh_hours
FROM hot
JOIN (SELECT year, station_id, min(origin) AS hotspot_id FROM reach GROUP BY ALL) USING (year, station_id)
WINDOW w AS (PARTITION BY year, hotspot_id)
