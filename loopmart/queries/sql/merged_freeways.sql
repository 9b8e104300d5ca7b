-- The freeway dimension after a merge, without keys and districts, which are free on new rows.
SELECT freeway_number, direction_of_travel, freeway_label, created_at, false AS is_new
FROM freeway_dim
UNION ALL
SELECT *, format('SR-{} {}', freeway, direction_of_travel), TIMESTAMP '2024-04-05', true
FROM (
    SELECT freeway, direction_of_travel FROM merged_station_versions
    WHERE is_current AND freeway IS NOT NULL AND direction_of_travel IS NOT NULL
    EXCEPT
    SELECT freeway_number, direction_of_travel FROM freeway_dim
)
