WITH flags AS (
    SELECT station_id, p.freeway IS DISTINCT FROM m.freeway AS freeway_differs,
           p.direction_of_travel IS DISTINCT FROM m.direction_of_travel AS direction_differs,
           p.district IS DISTINCT FROM m.district AS district_differs,
           p.station_type IS DISTINCT FROM m.station_type AS type_differs
    FROM station_profiles p
    JOIN station_metadata_latest m USING (station_id)
)
SELECT station_id,
       CASE WHEN last_sample IS NULL THEN 'NO_READINGS'
            WHEN editions IS NULL THEN 'NO_METADATA'
            WHEN true IN (freeway_differs, direction_differs, district_differs, type_differs)
            THEN 'DIFFERS'
            ELSE 'AGREES' END AS status,
       freeway_differs, direction_differs, district_differs, type_differs, last_sample,
       meta_effective_date
FROM station_profiles
FULL JOIN station_metadata_latest USING (station_id)
LEFT JOIN flags USING (station_id)
