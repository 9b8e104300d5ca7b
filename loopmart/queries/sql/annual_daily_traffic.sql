WITH flows AS (
    SELECT station_id, year(sample_date)::INT AS year, sample_date, hour_sk, total_flow_veh AS flow
    FROM counted_readings
    WHERE total_flow_veh BETWEEN 0 AND 20000
), complete_days AS (
    SELECT station_id, year, isodow(sample_date) AS weekday, month(sample_date) AS month,
           sum(flow) AS flow
    FROM flows
    GROUP BY station_id, year, sample_date
    HAVING count(*) = 24 AND count(DISTINCT hour_sk) = 24
), weighted_days AS (
    SELECT *, flow / count(*) OVER (PARTITION BY station_id, year, weekday, month)
                   / count(DISTINCT month) OVER (PARTITION BY station_id, year, weekday)
                   / count(DISTINCT weekday) OVER (PARTITION BY station_id, year) AS contribution
    FROM complete_days
), design_hours AS (
    SELECT station_id, year, list(flow ORDER BY flow DESC)[30] AS design_hour_flow_veh
    FROM flows
    GROUP BY ALL
)
SELECT station_id, year, count(*) AS complete_days, sum(contribution) AS daily_flow_veh,
       design_hour_flow_veh, design_hour_flow_veh / nullif(sum(contribution), 0) AS design_hour_share
FROM weighted_days
JOIN design_hours USING (station_id, year)
GROUP BY station_id, year, design_hour_flow_veh
