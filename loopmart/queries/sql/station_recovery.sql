WITH years AS (
    SELECT station_id, posted_date_sk // 10000 AS year, count(DISTINCT posted_date_sk) AS days,
           sum(total_delay_veh_hours)::DECIMAL(26, 3) AS delay
    FROM daily_rollup
    WHERE total_delay_veh_hours IS NOT NULL AND posted_date_sk <> 19000101
    GROUP BY ALL
), ranked AS (
    SELECT *, delay / days AS per_day, rank() OVER (PARTITION BY year ORDER BY delay DESC) AS place
    FROM years
)
SELECT r.station_id, r.year, r.days AS days_observed, r.delay AS total_delay_veh_hours,
       r.per_day AS delay_per_day, 100 * r.per_day / nullif(base.per_day, 0) AS pct_of_baseline,
       r.place AS delay_rank, earlier.place - r.place AS places_climbed
FROM ranked r
LEFT JOIN ranked base ON base.station_id = r.station_id AND base.year = 2019
LEFT JOIN ranked earlier ON earlier.station_id = r.station_id AND earlier.year = r.year - 1
