WITH years AS (
    SELECT posted_date_sk // 10000 AS year, count(*) AS hourly_rows,
           sum(delay_veh_hours)::DECIMAL(24, 3) AS total_delay_veh_hours
    FROM hourly_facts
    GROUP BY ALL
)
SELECT *, 100 * total_delay_veh_hours
          / (SELECT nullif(total_delay_veh_hours, 0) FROM years WHERE year = 2019) AS pct_of_baseline
FROM years
