-- Every raw reading with the keys and measures that it would have as a fact.
-- v and q are speed and flow in hundredths, and l is the length in thousandths.
SELECT * EXCLUDE (v, l, q),
       coalesce(district, 0) AS district_sk,
       CASE WHEN year(sample_datetime) BETWEEN 2015 AND 2030
            THEN strftime(sample_datetime, '%Y%m%d')::INT ELSE 19000101 END AS posted_date_sk,
       hour(sample_datetime)::INT AS hour_sk,
       65::DECIMAL(6, 2) AS free_flow_speed_mph,
       CASE WHEN (6500 - v) * l * v < 0 THEN 0.000
            ELSE exact_ratio((6500 - v) * l * 60, 65000 * v, 8, 3) END AS delay_min_per_veh,
       CASE WHEN (6500 - v) * l * q * v < 0 THEN 0.000
            ELSE exact_ratio((6500 - v) * l * q, 6500000 * v, 12, 3) END AS delay_veh_hours,
       exact_ratio(q * l, 100000, 14, 3) AS vmt,
       exact_ratio(q * l, 1000 * v, 14, 3) AS vht
FROM (
    SELECT *,
           nullif((avg_speed_mph * 100)::HUGEINT, 0) AS v,
           coalesce((station_length_mi * 1000)::HUGEINT, 500) AS l,
           coalesce((total_flow_veh * 100)::HUGEINT, 0) AS q
    FROM raw_readings
)
