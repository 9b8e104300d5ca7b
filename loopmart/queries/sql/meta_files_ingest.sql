SELECT file_name, upload_date, line_no, name_date AS meta_effective_date,
       TRY_CAST(numbers[1] AS BIGINT) AS station_id,
       TRY_CAST(numbers[2] AS BIGINT) AS freeway,
       texts[3] AS direction_of_travel,
       TRY_CAST(numbers[4] AS BIGINT) AS district,
       TRY_CAST(numbers[5] AS BIGINT) AS county_id,
       TRY_CAST(numbers[6] AS BIGINT) AS city_id,
       texts[7] AS state_pm,
       TRY_CAST(numbers[8] AS DECIMAL(8, 3)) AS abs_pm,
       TRY_CAST(numbers[9] AS DECIMAL(9, 6)) AS latitude,
       TRY_CAST(numbers[10] AS DECIMAL(9, 6)) AS longitude,
       TRY_CAST(numbers[11] AS DECIMAL(6, 3)) AS length_mi,
       texts[12] AS station_type,
       TRY_CAST(numbers[13] AS INT) AS lane_count,
       texts[14] AS station_name
FROM judged_lines
WHERE kind = 'meta' AND is_accepted
