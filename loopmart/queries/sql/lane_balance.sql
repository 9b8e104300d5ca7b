WITH kept AS (
    SELECT r.station_id, r.total_flow_veh, rtrim(ltrim(line_text, chr(65279)), chr(13)) AS bare,
           regexp_extract_all(bare || ',', '("(?:[^"]|"")*"|[^,]*),', 1)[13:] AS cells
    FROM hourly_files_ingest r
    JOIN hour_lines l
      ON (l.file_name, l.upload_date, l.line_no) = (r.file_name, r.upload_date, r.file_row_number)
    QUALIFY row_number() OVER (
        PARTITION BY station_id, sample_datetime
        ORDER BY r.upload_date DESC, r.file_name DESC, line_no DESC) = 1
), cells AS (
    SELECT station_id, total_flow_veh, reading_no, unnest(cells) AS cell,
           generate_subscripts(cells, 1) - 1 AS position
    FROM (SELECT *, row_number() OVER () AS reading_no FROM kept)
), numbers AS (
    SELECT *, if(regexp_full_match(cell, '"[^"]*"'), cell[2:-2], cell) AS text,
           if(regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *'),
              round(TRY_CAST(regexp_replace(trim(text), '(\.[0-9]{7})[0-9]+', '\1') AS DECIMAL(30, 7)), 2),
              NULL) AS number
    FROM cells
), lanes AS (
    SELECT station_id, total_flow_veh, reading_no, (position // 3 + 1)::INT AS lane_no,
           TRY_CAST(max(number) FILTER (position % 3 = 0) AS DECIMAL(10, 2)) AS flow,
           TRY_CAST(max(number) FILTER (position % 3 = 2) AS DECIMAL(6, 2)) AS speed
    FROM numbers
    GROUP BY 1, 2, 3, 4
), totals AS (
    SELECT station_id, lane_no, count(*) AS hours,
           count(*) FILTER (flow = 0 AND total_flow_veh > 0) AS silent_hours,
           sum(flow)::DECIMAL(22, 2) AS flow_veh,
           sum(flow * speed) FILTER (speed > 0) / nullif(sum(flow) FILTER (speed > 0), 0) AS avg_speed_mph
    FROM lanes
    WHERE flow >= 0
    GROUP BY station_id, lane_no
)
SELECT *, flow_veh / nullif(sum(flow_veh) OVER station, 0) AS flow_share,
       (flow_veh / hours) / nullif(sum(flow_veh) OVER station / sum(hours) OVER station, 0) AS load_ratio
FROM totals
WINDOW station AS (PARTITION BY station_id)
