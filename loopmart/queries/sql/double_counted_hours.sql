SELECT station_id, posted_date_sk, count(DISTINCT sample_datetime) AS hours, count(*) AS surplus_rows,
       sum(total_flow_veh)::DECIMAL(22, 2) AS surplus_flow_veh,
       sum(delay_veh_hours)::DECIMAL(24, 3) AS surplus_delay_veh_hours
FROM hourly_facts_incremental f
SEMI JOIN hourly_facts_incremental later
  ON later.station_id = f.station_id AND later.sample_datetime = f.sample_datetime
 AND later.version_no > f.version_no
GROUP BY ALL
