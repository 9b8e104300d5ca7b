SELECT station_id, sample_datetime, district, freeway, direction_of_travel, lane_type,
       station_length_mi, samples, pct_observed, total_flow_veh, avg_occupancy, avg_speed_mph,
       ingest_batch_id, copies
FROM counted_readings
JOIN (SELECT station_id, sample_datetime, count(*) AS copies FROM raw_readings GROUP BY ALL)
     USING (station_id, sample_datetime)
