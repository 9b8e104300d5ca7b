WITH batches AS (
    SELECT ingest_batch_id, count(*) AS raw_rows,
           lag(ingest_batch_id) OVER (ORDER BY ingest_batch_id) AS after_batch
    FROM raw_readings
    GROUP BY ingest_batch_id
), newest AS (
    SELECT after_batch, station_id, max(sample_datetime) AS newest_time
    FROM staging_after_each_batch
    GROUP BY ALL
), compared AS (
    SELECT d.ingest_batch_id, raw_rows, d.sample_date, d.sample_datetime < newest_time AS is_old,
           CASE WHEN s.batch_no IS NULL THEN 'inserted'
                WHEN (d.district, d.freeway, d.direction_of_travel, d.lane_type, d.station_length_mi,
                      d.samples, d.pct_observed, d.total_flow_veh, d.avg_occupancy, d.avg_speed_mph)
                     IS DISTINCT FROM
                     (s.district, s.freeway, s.direction_of_travel, s.lane_type, s.station_length_mi,
                      s.samples, s.pct_observed, s.total_flow_veh, s.avg_occupancy, s.avg_speed_mph)
                THEN 'corrected'
                ELSE 'unchanged' END AS effect
    FROM batch_deliveries d
    JOIN batches USING (ingest_batch_id)
    LEFT JOIN newest USING (after_batch, station_id)
    LEFT JOIN staging_after_each_batch s USING (after_batch, station_id, sample_datetime)
)
SELECT ingest_batch_id, raw_rows, raw_rows - count(*) AS repeated_rows,
       count(*) FILTER (effect = 'inserted') AS inserted_rows,
       count(*) FILTER (effect = 'corrected') AS corrected_rows,
       count(*) FILTER (effect = 'unchanged') AS unchanged_rows,
       count(*) FILTER (effect = 'inserted' AND is_old) AS late_rows,
       count(DISTINCT sample_date) FILTER (effect <> 'unchanged') AS dates_changed
FROM compared
GROUP BY ingest_batch_id, raw_rows
