SELECT 'facts' AS table_name, count(*) AS row_count,
       sum(total_flow_veh)::DECIMAL(26, 2) AS total_flow_veh
FROM hourly_facts
UNION ALL
SELECT 'rollup', count(*), sum(total_flow_veh)::DECIMAL(26, 2) FROM daily_rollup
