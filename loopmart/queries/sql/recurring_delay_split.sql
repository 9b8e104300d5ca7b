WITH delays AS (
    SELECT *, sample_datetime::DATE AS day, year(sample_datetime)::INT AS year,
           isodow(sample_datetime) > 5
               OR sample_datetime::DATE IN (SELECT holiday_date FROM holidays) AS is_free
    FROM hourly_facts
    WHERE delay_veh_hours IS NOT NULL AND posted_date_sk <> 19000101
), medians AS (
    SELECT station_id, year, hour_sk, is_free,
           list_sort(list(delay_veh_hours))[(count(*) + 1) // 2] AS usual
    FROM delays
    GROUP BY station_id, year, hour_sk, is_free
), days AS (
    SELECT freeway, direction_of_travel, district_sk, year, day, count(*) AS hours,
           sum(delay_veh_hours) AS delay, sum(greatest(delay_veh_hours - usual, 0)) AS excess
    FROM delays
    JOIN medians USING (station_id, year, hour_sk, is_free)
    GROUP BY ALL
)
SELECT freeway, direction_of_travel, district_sk, year, sum(hours)::BIGINT AS hourly_rows,
       sum(delay)::DECIMAL(24, 3) AS total_delay_veh_hours,
       sum(delay - excess)::DECIMAL(24, 3) AS recurring_delay_veh_hours,
       sum(excess)::DECIMAL(24, 3) AS excess_delay_veh_hours,
       sum(excess)::DOUBLE / nullif(sum(delay), 0)::DOUBLE AS excess_share,
       first(day ORDER BY excess DESC, day) FILTER (excess > 0) AS worst_date
FROM days
GROUP BY freeway, direction_of_travel, district_sk, year
