WITH f AS (
    SELECT * FROM hourly_facts_incremental
    QUALIFY version_no = max(version_no) OVER (PARTITION BY station_id, sample_datetime)
), s AS (
    SELECT * FROM staging_after_each_batch QUALIFY batch_no = max(batch_no) OVER ()
)
SELECT station_id, sample_datetime,
       f.ingest_batch_id AS fact_batch_id, s.ingest_batch_id AS staged_batch_id,
       f.total_flow_veh AS fact_flow, s.total_flow_veh AS staged_flow,
       f.avg_occupancy AS fact_occupancy, s.avg_occupancy AS staged_occupancy,
       f.avg_speed_mph AS fact_speed, s.avg_speed_mph AS staged_speed,
       f.delay_veh_hours AS fact_delay, s.delay_veh_hours AS staged_delay
FROM f
JOIN s USING (station_id, sample_datetime)
WHERE (fact_flow, fact_occupancy, fact_speed)
      IS DISTINCT FROM (staged_flow, staged_occupancy, staged_speed)
