WITH station_years AS (
    SELECT posted_date_sk // 10000 AS year, floor(20 * latitude)::INT AS cell_row,
           floor(20 * longitude)::INT AS cell_col, station_id, sum(total_delay_veh_hours) AS delay
    FROM daily_rollup
    JOIN positioned_stations USING (station_id)
    WHERE total_delay_veh_hours IS NOT NULL
    GROUP BY ALL
)
SELECT year, cell_row, cell_col, count(*) AS stations,
       sum(delay)::DECIMAL(26, 3) AS total_delay_veh_hours,
       first(station_id ORDER BY delay DESC, station_id) AS worst_station_id
FROM station_years
GROUP BY ALL
