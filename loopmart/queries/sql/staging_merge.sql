SELECT station_id, sample_datetime, district, freeway, direction_of_travel, lane_type,
       station_length_mi, samples, pct_observed, total_flow_veh, avg_occupancy, avg_speed_mph,
       ingest_batch_id
FROM batch_deliveries
QUALIFY ingest_batch_id = max(ingest_batch_id) OVER (PARTITION BY station_id, sample_datetime)
