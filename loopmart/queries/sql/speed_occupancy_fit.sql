SELECT station_id, count(*) AS readings, regr_intercept(avg_speed_mph, avg_occupancy) AS intercept_mph,
       regr_slope(avg_speed_mph, avg_occupancy) AS slope,
       CASE WHEN count(DISTINCT avg_speed_mph) > 1
            THEN corr(avg_speed_mph, avg_occupancy) ** 2 END AS r_squared,
       CASE WHEN slope < 0 THEN -intercept_mph / slope END AS jam_occupancy
FROM counted_readings
WHERE lane_type = 'ML' AND avg_speed_mph > 0 AND avg_occupancy > 0 AND avg_occupancy <= 1
GROUP BY station_id
HAVING count(*) >= 30 AND count(DISTINCT avg_occupancy) > 1
