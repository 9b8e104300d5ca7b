SELECT year,
       (row_number() OVER (
           PARTITION BY year
           ORDER BY sum_delay_veh_hours DESC, station_id, district_name, region NULLS FIRST
       ))::INT AS delay_rank,
       station_id, station_name, freeway, direction_of_travel, district_name, latitude, longitude,
       days_observed, sum_delay_veh_hours,
       sum_delay_veh_hours / nullif(sum(sum_delay_veh_hours) OVER (PARTITION BY year), 0)
           AS share_of_year
FROM station_bottlenecks
QUALIFY delay_rank <= 20
