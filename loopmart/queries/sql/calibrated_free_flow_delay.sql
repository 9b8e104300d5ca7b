WITH used AS (
    SELECT station_id, sample_datetime, avg_speed_mph AS v,
           coalesce(station_length_mi, 0.5)::DOUBLE * coalesce(total_flow_veh, 0) AS miles
    FROM counted_readings
    WHERE avg_speed_mph > 0
), nights AS (
    SELECT station_id, list(v ORDER BY v)[(85 * count(*) + 99) // 100] AS own
    FROM used
    WHERE hour(sample_datetime) >= 22 OR hour(sample_datetime) <= 5
    GROUP BY station_id
    HAVING count(*) >= 20
)
SELECT station_id, year(sample_datetime)::INT AS year,
       coalesce(own, 65)::DECIMAL(6, 2) AS free_flow_speed_mph, count(*) AS readings,
       sum(greatest((1 / v - 1 / 65) * miles, 0)) AS delay_at_65,
       sum(greatest((1 / v - 1 / coalesce(own, 65)) * miles, 0)) AS delay_at_own_speed
FROM used
LEFT JOIN nights USING (station_id)
GROUP BY ALL
