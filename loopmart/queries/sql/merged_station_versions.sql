-- The station dimension after a merge, without its surrogate keys, whose values are free.
WITH judged AS (
    SELECT d.*,
           d.is_current AND p.station_id IS NOT NULL
           AND (coalesce(d.freeway, -1), coalesce(d.direction_of_travel, ''),
                coalesce(d.district, -1), coalesce(d.station_type, ''))
            <> (coalesce(p.freeway, -1), coalesce(p.direction_of_travel, ''),
                coalesce(p.district, -1), coalesce(p.station_type, '')) AS closes
    FROM station_dim d
    LEFT JOIN station_profiles p ON p.station_id = d.station_nk
), kept AS (
    SELECT * EXCLUDE (closes) REPLACE (
        if(closes, TIMESTAMP '2024-04-05', effective_to) AS effective_to,
        is_current AND NOT closes AS is_current)
    FROM judged
), merged AS (
    SELECT * FROM kept
    UNION ALL BY NAME
    SELECT station_id AS station_nk, freeway, direction_of_travel, district, station_type,
           'Station ' || station_id AS station_name, TIMESTAMP '2024-04-05' AS effective_from,
           true AS is_current, TIMESTAMP '2024-04-05' AS created_at
    FROM station_profiles
    WHERE station_id NOT IN (SELECT station_nk FROM kept WHERE is_current)
)
SELECT station_nk,
       (row_number() OVER (PARTITION BY station_nk ORDER BY station_sk NULLS LAST))::INT AS version_no,
       * EXCLUDE (station_sk, station_nk)
FROM merged
