WITH summaries AS (
    SELECT after_batch, batch_no, station_id, sample_date, count(*) AS hours,
           sum(total_flow_veh)::DECIMAL(22, 2) AS flow, sum(delay_veh_hours)::DECIMAL(24, 3) AS delay
    FROM staging_after_each_batch
    GROUP BY ALL
)
SELECT n.after_batch AS ingest_batch_id, n.station_id, n.sample_date,
       if(o.hours IS NULL, 'INSERT', 'UPDATE') AS change_type,
       o.hours AS old_hours, n.hours AS new_hours, o.flow AS old_flow, n.flow AS new_flow,
       o.delay AS old_delay, n.delay AS new_delay
FROM summaries n
LEFT JOIN summaries o
  ON o.station_id = n.station_id AND o.sample_date = n.sample_date AND o.batch_no = n.batch_no - 1
WHERE (o.hours, o.flow, o.delay) IS DISTINCT FROM (n.hours, n.flow, n.delay)
