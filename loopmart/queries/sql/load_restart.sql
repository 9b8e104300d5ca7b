-- raw_readings := readings_by_upload_day
WITH totals(table_name, row_count, flow) AS (
    SELECT 'raw', count(*), sum(total_flow_veh) FROM raw_readings
    UNION ALL SELECT 'staging', count(*), sum(total_flow_veh) FROM staging_merge
    UNION ALL SELECT 'stations', count(*), NULL FROM station_history
    UNION ALL SELECT 'freeways', count(DISTINCT freeway || ' ' || direction_of_travel), NULL
              FROM station_history
    UNION ALL SELECT 'facts', count(*), sum(total_flow_veh) FROM hourly_facts_incremental
    UNION ALL SELECT 'rollup', count(*), sum(total_flow_veh) FROM daily_rollup_refresh
)
SELECT table_name, row_count, flow::DECIMAL(26, 2) AS total_flow_veh FROM totals
