SELECT file_name, upload_date, line_no AS file_row_number,
       try_strptime(texts[1], '%m/%d/%Y %H:%M:%S') AS sample_datetime,
       TRY_CAST(numbers[2] AS BIGINT) AS station_id,
       TRY_CAST(numbers[3] AS BIGINT) AS district,
       TRY_CAST(numbers[4] AS BIGINT) AS freeway,
       texts[5] AS direction_of_travel,
       texts[6] AS lane_type,
       TRY_CAST(numbers[7] AS DECIMAL(6, 3)) AS station_length_mi,
       TRY_CAST(numbers[8] AS INT) AS samples,
       TRY_CAST(numbers[9] AS DECIMAL(5, 2)) AS pct_observed,
       TRY_CAST(numbers[10] AS DECIMAL(10, 2)) AS total_flow_veh,
       TRY_CAST(numbers[11] AS DECIMAL(8, 6)) AS avg_occupancy,
       TRY_CAST(numbers[12] AS DECIMAL(6, 2)) AS avg_speed_mph
FROM judged_lines
WHERE kind = 'hourly' AND is_accepted
