WITH exports AS (
    SELECT name[2:3]::INT AS district, make_date(name[23:26]::INT, name[28:29]::INT, 1) AS first_day,
           size_bytes
    FROM (SELECT split_part(file_name, '/', -1) AS name, size_bytes FROM stage_files)
    WHERE name GLOB 'd[0-9][0-9]_text_station_hour_[0-9][0-9][0-9][0-9]_[0-9][0-9][._]*'
      AND name GLOB '*.txt.gz' AND name[28:29] BETWEEN '01' AND '12'
), expected AS (
    SELECT district, unnest(generate_series(min(first_day), max(first_day), to_months(1))) AS first_day
    FROM exports
    GROUP BY district
)
SELECT district, year(first_day)::INT AS year, month(first_day)::INT AS month,
       count(size_bytes) AS empty_files
FROM expected
LEFT JOIN exports USING (district, first_day)
GROUP BY ALL
HAVING count(*) FILTER (size_bytes > 0) = 0
