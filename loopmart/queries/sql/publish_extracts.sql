WITH published(view_name, delay, flow) AS (
    SELECT 'wait_by_freeway_hour', total_delay_veh_hours, total_flow_veh FROM wait_by_freeway_hour
    UNION ALL
    SELECT 'holiday_vs_normal', total_delay_veh_hours, total_flow_veh FROM holiday_vs_normal
    UNION ALL
    SELECT 'day_vs_night', total_delay_veh_hours, total_flow_veh FROM day_vs_night
    UNION ALL
    SELECT 'station_bottlenecks', sum_delay_veh_hours, sum_total_flow_veh FROM station_bottlenecks
    UNION ALL
    SELECT 'district_summary', total_delay_veh_hours, total_flow_veh FROM district_summary
)
SELECT view_name, count(published.view_name) AS row_count,
       sum(delay)::DECIMAL(30, 3) AS total_delay_veh_hours,
       sum(flow)::DECIMAL(30, 2) AS total_flow_veh, has_extract
FROM (VALUES ('wait_by_freeway_hour', true), ('holiday_vs_normal', false), ('day_vs_night', true),
             ('station_bottlenecks', false), ('district_summary', false)) v(view_name, has_extract)
LEFT JOIN published USING (view_name)
GROUP BY ALL
