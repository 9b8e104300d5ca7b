-- The names that a backfill of 2018 and 2020 to 2023 selects.
SELECT DISTINCT kind, file_name, digits::INT AS year
FROM (
    SELECT 'hourly' AS kind, file_name,
           regexp_extract(split_part(file_name, '/', -1),
                          '^d\d\d_text_station_hour_(\d{4})_.*\.txt\.gz$', 1) AS digits
    FROM hour_lines
    UNION ALL
    SELECT 'meta', file_name,
           regexp_extract(split_part(file_name, '/', -1), '^d\d\d_text_meta_(\d{4})_.*\.txt$', 1)
    FROM meta_lines
)
WHERE digits IN ('2018', '2020', '2021', '2022', '2023')
