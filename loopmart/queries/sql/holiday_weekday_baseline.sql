SELECT h.full_date, h.freeway_label, h.district_name, h.region, h.holiday_name, h.is_travel_heavy,
       h.total_delay_veh_hours,
       count(o.total_delay_veh_hours) AS baseline_days,
       avg(o.total_delay_veh_hours) AS baseline_delay_veh_hours,
       max(h.total_delay_veh_hours) / nullif(avg(o.total_delay_veh_hours), 0) AS delay_ratio
FROM holiday_vs_normal h
LEFT JOIN holiday_vs_normal o
  ON o.day_class = 'NON_HOLIDAY' AND o.freeway_label = h.freeway_label
 AND o.district_name = h.district_name AND o.region IS NOT DISTINCT FROM h.region
 AND abs(o.full_date - h.full_date) IN (7, 14, 21, 28)
WHERE h.day_class = 'HOLIDAY'
GROUP BY ALL
