-- Within a period, a reading's places among all readings and among equal ones rise in step.
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY sample_datetime)
            - row_number() OVER (PARTITION BY station_id, freeway, direction_of_travel, district, lane_type
                                 ORDER BY sample_datetime) AS others_before
    FROM counted_readings
)
SELECT station_id,
       (row_number() OVER (PARTITION BY station_id ORDER BY min(sample_datetime)))::INT AS period_no,
       freeway, direction_of_travel, district, lane_type AS station_type,
       min(sample_datetime) AS first_sample, max(sample_datetime) AS last_sample, count(*) AS readings
FROM placed
GROUP BY station_id, freeway, direction_of_travel, district, lane_type, others_before
