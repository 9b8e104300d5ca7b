SELECT freeway, direction_of_travel, district, year(sample_datetime)::INT AS year, peak_period,
       count(*) AS hours, avg(travel_time_index) AS mean_index,
       list_sort(list(travel_time_index))[(count(*) + 1) // 2] AS median_index,
       list_sort(list(travel_time_index))[(95 * count(*) + 99) // 100] AS planning_index,
       planning_index / mean_index AS buffer_ratio
FROM corridor_travel_time
JOIN day_hours ON hour_sk = hour(sample_datetime)
WHERE isodow(sample_datetime) <= 5 AND sample_datetime::DATE NOT IN (SELECT holiday_date FROM holidays)
GROUP BY 1, 2, 3, 4, 5
HAVING count(*) >= 10
