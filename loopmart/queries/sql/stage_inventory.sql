WITH named AS (
    SELECT *, split_part(file_name, '/', -1) AS name,
           CASE WHEN name GLOB 'd[0-9][0-9]_text_station_hour_[0-9][0-9][0-9][0-9]_*.txt.gz'
                THEN 'hourly'
                WHEN name GLOB 'd[0-9][0-9]_text_meta_[0-9][0-9][0-9][0-9]_*.txt' THEN 'meta'
                ELSE 'other' END AS kind
    FROM stage_files
)
SELECT kind,
       (CASE kind WHEN 'hourly' THEN name[23:26] WHEN 'meta' THEN name[15:18] ELSE '0' END)::INT AS year,
       count(*) AS files, count(*) FILTER (size_bytes = 0) AS empty_files,
       count(DISTINCT name[2:3]) FILTER (kind <> 'other') AS districts,
       sum(size_bytes)::BIGINT AS total_bytes, max(modified_at) AS last_modified_at
FROM named
GROUP BY ALL
