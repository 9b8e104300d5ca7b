SELECT posted_date_sk, district_sk, count(*) AS hourly_rows, count(DISTINCT station_id) AS stations,
       count(DISTINCT ingest_batch_id) AS batches, max(ingest_batch_id) AS last_batch_id,
       sum(total_flow_veh)::DECIMAL(22, 2) AS total_flow_veh,
       sum(delay_veh_hours)::DECIMAL(24, 3) AS total_delay_veh_hours
FROM hourly_facts_incremental
GROUP BY posted_date_sk, district_sk
