-- One row per data line and field of both archives: its text, its number and its fault.
WITH fields(kind, field_no, type, size, scale) AS (
    VALUES ('hourly', 1, 'time', NULL, NULL), ('hourly', 2, 'key', 63, 0),
           ('hourly', 3, 'integer', 63, 0), ('hourly', 4, 'integer', 63, 0),
           ('hourly', 5, 'text', 2, NULL), ('hourly', 6, 'text', 4, NULL),
           ('hourly', 7, 'decimal', 6, 3), ('hourly', 8, 'integer', 31, 0),
           ('hourly', 9, 'decimal', 5, 2), ('hourly', 10, 'decimal', 10, 2),
           ('hourly', 11, 'decimal', 8, 6), ('hourly', 12, 'decimal', 6, 2),
           ('meta', 1, 'key', 63, 0), ('meta', 2, 'integer', 63, 0),
           ('meta', 3, 'text', 2, NULL), ('meta', 4, 'integer', 63, 0),
           ('meta', 5, 'integer', 63, 0), ('meta', 6, 'integer', 63, 0),
           ('meta', 7, 'text', 20, NULL), ('meta', 8, 'decimal', 8, 3),
           ('meta', 9, 'decimal', 9, 6), ('meta', 10, 'decimal', 9, 6),
           ('meta', 11, 'decimal', 6, 3), ('meta', 12, 'text', 4, NULL),
           ('meta', 13, 'integer', 31, 0), ('meta', 14, 'text', 200, NULL)
), lines AS (
    SELECT 'hourly' AS kind, *, rtrim(ltrim(line_text, chr(65279)), chr(13)) AS bare,
           regexp_extract_all(bare || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS cells
    FROM hour_lines
    UNION ALL
    SELECT 'meta', *, rtrim(ltrim(line_text, chr(65279)), chr(13)) AS bare,
           regexp_extract_all(bare || chr(9), '("(?:[^"]|"")*"|[^\t]*)\t', 1)
    FROM meta_lines
    WHERE line_no > 1
), texts AS (
    SELECT * EXCLUDE (cells),
           if(regexp_full_match(cells[field_no], '"(?:[^"]|"")*"'),
              replace(cells[field_no][2:-2], '""', '"'), cells[field_no]) AS cell,
           if(cell IN ('', 'NULL', 'null'), NULL, cell) AS text,
           regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *') AS is_number,
           TRY_CAST(regexp_replace(trim(text), '(\.[0-9]{7})[0-9]+', '\1') AS DECIMAL(30, 7)) AS number,
           CASE scale WHEN 0 THEN round(number, 0) WHEN 2 THEN round(number, 2)
                      WHEN 3 THEN round(number, 3) WHEN 6 THEN round(number, 6) END AS value
    FROM lines
    JOIN fields USING (kind)
)
SELECT kind, file_name, upload_date, line_no, line_text, field_no, text, value,
       CASE WHEN text IS NULL THEN if(type IN ('time', 'key'), 'MISSING', NULL)
            WHEN type = 'text' THEN if(length(text) > size, 'TOO_LONG', NULL)
            WHEN type = 'time' THEN if(
                strftime(try_strptime(text, '%m/%d/%Y %H:%M:%S'), '%m/%d/%Y %H:%M:%S') = text
                AND length(text) = 19, NULL, 'BAD_TIME')
            WHEN NOT is_number THEN 'BAD_NUMBER'
            WHEN type = 'decimal' THEN if(abs(value) < 10 ** (size - scale), NULL, 'OVERFLOW')
            ELSE if(value::HUGEINT BETWEEN -(1::HUGEINT << size) AND (1::HUGEINT << size) - 1,
                    NULL, 'OVERFLOW') END AS fault
FROM texts
