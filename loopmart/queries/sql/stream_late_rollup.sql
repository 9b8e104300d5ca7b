WITH firsts AS (
    SELECT *, min(ingest_batch_id) OVER (PARTITION BY station_id, sample_date) AS first_batch_id
    FROM batch_deliveries
    QUALIFY ingest_batch_id = min(ingest_batch_id) OVER (PARTITION BY station_id, sample_datetime)
)
SELECT station_id, sample_date, count(*) AS hours_observed,
       sum(total_flow_veh)::DECIMAL(22, 2) AS total_flow_veh, min(avg_speed_mph) AS peak_hour_speed_mph,
       sum(delay_veh_hours)::DECIMAL(24, 3) AS total_delay_veh_hours,
       first_batch_id, max(ingest_batch_id) AS last_batch_id,
       count(*) FILTER (ingest_batch_id <> first_batch_id) AS late_hours
FROM firsts
GROUP BY ALL
