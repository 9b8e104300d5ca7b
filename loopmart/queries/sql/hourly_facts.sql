SELECT station_id, sample_datetime, freeway, direction_of_travel, district_sk, posted_date_sk,
       hour_sk, samples, pct_observed, total_flow_veh, avg_occupancy, avg_speed_mph,
       free_flow_speed_mph, delay_min_per_veh, delay_veh_hours, vmt, vht
FROM counted_readings
SEMI JOIN station_profiles USING (freeway, direction_of_travel)
