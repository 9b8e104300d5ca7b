SELECT full_date, freeway_label, district_name, region, day_class, holiday_name,
       total_delay_veh_hours, count(*) OVER w AS group_days,
       list_sort(list(total_delay_veh_hours) OVER w)[(95 * group_days + 99) // 100]
           AS p95_delay_veh_hours,
       total_delay_veh_hours > p95_delay_veh_hours AS is_outlier
FROM holiday_vs_normal
WHERE total_delay_veh_hours IS NOT NULL AND year <> 1900
WINDOW w AS (PARTITION BY freeway_label, district_name, region)
