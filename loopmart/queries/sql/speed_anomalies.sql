WITH used AS (
    SELECT station_id, sample_datetime, avg_speed_mph, hour_sk, isodow(sample_datetime) > 5 AS weekend
    FROM counted_readings
    WHERE avg_speed_mph > 0
), usual AS (
    SELECT station_id, hour_sk, weekend, list_sort(speeds)[(len(speeds) + 1) // 2] AS usual_speed_mph,
           speeds
    FROM (SELECT station_id, hour_sk, weekend, list(avg_speed_mph) AS speeds FROM used GROUP BY ALL)
    WHERE len(speeds) >= 10
), spreads AS (
    SELECT *, list_sort([abs(speed - usual_speed_mph) FOR speed IN speeds])[(len(speeds) + 1) // 2]
              AS spread
    FROM usual
)
SELECT station_id, sample_datetime, avg_speed_mph, usual_speed_mph,
       spread::DECIMAL(6, 2) AS usual_spread_mph,
       (usual_speed_mph - avg_speed_mph)::DECIMAL(6, 2) AS drop_mph
FROM used
JOIN spreads USING (station_id, hour_sk, weekend)
WHERE drop_mph > 15 AND drop_mph > 5 * spread
