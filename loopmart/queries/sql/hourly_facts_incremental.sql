WITH loadable AS (
    SELECT d.*,
           (SELECT max(version_no) FROM station_history v
            WHERE v.station_id = d.station_id AND opened_batch_id <= d.ingest_batch_id) AS version_no
    FROM batch_deliveries d
    SEMI JOIN station_history known
      ON known.freeway = d.freeway AND known.direction_of_travel = d.direction_of_travel
     AND known.opened_batch_id <= d.ingest_batch_id
)
SELECT station_id, version_no, sample_datetime, freeway, direction_of_travel, district_sk,
       posted_date_sk, hour_sk, samples, pct_observed, total_flow_veh, avg_occupancy, avg_speed_mph,
       free_flow_speed_mph, delay_min_per_veh, delay_veh_hours, vmt, vht, ingest_batch_id
FROM loadable
QUALIFY row_number() OVER (
    PARTITION BY station_id, version_no, sample_datetime ORDER BY ingest_batch_id) = 1
