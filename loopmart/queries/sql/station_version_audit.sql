WITH counts AS (
    SELECT station_nk, count(*) AS versions, count(*) FILTER (is_current) AS current_rows,
           count(*) FILTER (
               is_current AND effective_to IS NOT NULL OR NOT is_current AND effective_to IS NULL
               OR effective_to < effective_from) AS bad_rows,
           count(*) FILTER (effective_to < next_from) AS gaps,
           count(next_from) FILTER (effective_to > next_from OR effective_to IS NULL)
               AS overlapping_pairs
    FROM (
        SELECT *, lead(effective_from) OVER (
            PARTITION BY station_nk ORDER BY effective_from, station_sk) AS next_from
        FROM station_dim
    )
    GROUP BY station_nk
)
SELECT *, current_rows = 1 AND bad_rows = 0 AND gaps = 0 AND overlapping_pairs = 0 AS is_sound
FROM counts
