WITH holes AS (
    SELECT station_id, sample_datetime AS start, avg_speed_mph AS before,
           lead(avg_speed_mph) OVER w AS after,
           date_diff('hour', sample_datetime, lead(sample_datetime) OVER w) AS span
    FROM counted_readings
    WHERE avg_speed_mph > 0 AND sample_datetime = date_trunc('hour', sample_datetime)
    WINDOW w AS (PARTITION BY station_id ORDER BY sample_datetime)
), filled AS (
    SELECT station_id, start + to_hours(i) AS sample_datetime,
           before + (after - before) * i / span AS filled_speed_mph, (span - 1)::INT AS hole_hours
    FROM holes
    JOIN range(1, 6) steps(i) ON i < span AND span <= 6
)
SELECT filled.*, r.file_name IS NOT NULL AS had_reading
FROM filled
LEFT JOIN counted_readings r USING (station_id, sample_datetime)
