WITH days AS (
    SELECT freeway, direction_of_travel, full_date,
           sum(total_delay_veh_hours)::DECIMAL(26, 3) AS day_delay
    FROM daily_rollup
    JOIN calendar_days ON date_sk = posted_date_sk
    WHERE total_delay_veh_hours IS NOT NULL AND year <> 1900
    GROUP BY ALL
)
SELECT d.*,
       count(*) FILTER (d.full_date - e.full_date < 7) AS week_days,
       avg(e.day_delay) FILTER (d.full_date - e.full_date < 7) AS week_mean_delay,
       max(e.day_delay) FILTER (d.full_date - e.full_date = 7) AS week_ago_delay,
       (sum(e.day_delay) FILTER (year(e.full_date) = year(d.full_date)))::DECIMAL(30, 3)
           AS year_to_date_delay
FROM days d
JOIN days e ON e.freeway = d.freeway AND e.direction_of_travel = d.direction_of_travel
           AND e.full_date <= d.full_date
GROUP BY ALL
