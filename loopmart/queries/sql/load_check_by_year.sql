WITH stages(year, stage) AS (
    SELECT year(sample_datetime), 'raw' FROM raw_readings
    UNION ALL SELECT year(sample_datetime), 'staged' FROM counted_readings
    UNION ALL SELECT posted_date_sk // 10000, 'hourly' FROM hourly_facts
    UNION ALL SELECT posted_date_sk // 10000, 'daily' FROM daily_rollup
)
SELECT year::INT AS year,
       count(*) FILTER (stage = 'raw') AS raw_rows,
       count(*) FILTER (stage = 'staged') AS staged_rows,
       count(*) FILTER (stage = 'hourly') AS hourly_rows,
       count(*) FILTER (stage = 'daily') AS daily_rows
FROM stages
GROUP BY ALL
