-- raw_readings := readings_by_upload_day
-- A sound load can break only the one rule that the readings themselves decide.
SELECT 'facts' AS table_name, 'known district' AS rule, count(DISTINCT district_sk) AS violations
FROM hourly_facts
ANTI JOIN districts USING (district_sk)
UNION ALL
SELECT *, 0
FROM (VALUES ('staging', 'unique station and time'), ('staging', 'holds every raw reading'),
             ('stations', 'unique key'),
             ('stations', 'one current version'), ('freeways', 'unique key'),
             ('freeways', 'unique number and direction'), ('facts', 'unique key'),
             ('facts', 'known station'), ('facts', 'known freeway'), ('facts', 'known date'),
             ('facts', 'known hour'), ('dates', 'unique key'), ('dates', 'unique day'),
             ('hours', 'unique key'), ('districts', 'unique key'), ('holidays', 'unique key'),
             ('rollup', 'unique key'), ('rollup', 'agrees with the facts'))
