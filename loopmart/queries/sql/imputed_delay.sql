SELECT district_sk, (posted_date_sk // 10000)::INT AS year, count(*) AS hourly_rows,
       count(*) FILTER (observed = 0) AS unobserved_rows,
       sum(delay_veh_hours)::DECIMAL(24, 3) AS total_delay_veh_hours,
       sum(delay_veh_hours * (1 - observed)) AS imputed_delay_veh_hours,
       imputed_delay_veh_hours / nullif(total_delay_veh_hours, 0) AS imputed_share
FROM (SELECT *, least(greatest(coalesce(pct_observed, 0), 0), 100) / 100 AS observed FROM hourly_facts)
WHERE delay_veh_hours IS NOT NULL
GROUP BY 1, 2
