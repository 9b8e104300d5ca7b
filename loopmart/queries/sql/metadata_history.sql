WITH states AS (
    SELECT *, (freeway, direction_of_travel, station_type, lane_count, abs_pm, latitude, longitude)
              AS state,
           row_number() OVER (PARTITION BY station_id ORDER BY meta_effective_date) AS edition_no,
           count(*) OVER (PARTITION BY station_id) AS all_editions
    FROM inventory_editions
), changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY station_id ORDER BY edition_no)
)
SELECT station_id, (row_number() OVER w)::INT AS version_no, meta_effective_date AS valid_from,
       lead(meta_effective_date) OVER w AS valid_to,
       coalesce(lead(edition_no) OVER w, all_editions + 1) - edition_no AS editions,
       freeway, direction_of_travel, station_type, lane_count, abs_pm, latitude, longitude
FROM changes
WINDOW w AS (PARTITION BY station_id ORDER BY edition_no)
