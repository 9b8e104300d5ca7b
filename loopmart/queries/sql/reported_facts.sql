-- Hourly facts of known districts, with everything that reports group them by.
SELECT *, format('SR-{} {}', freeway, direction_of_travel) AS freeway_label
FROM hourly_facts
JOIN districts USING (district_sk)
JOIN day_hours USING (hour_sk)
JOIN calendar_days ON date_sk = posted_date_sk
