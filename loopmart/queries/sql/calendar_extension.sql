WITH dated AS (
    SELECT *, if(year(sample_datetime) BETWEEN 2014 AND 2036, sample_datetime::DATE,
                 DATE '1900-01-01') AS full_date
    FROM hourly_facts
), station_days AS (
    SELECT full_date, count(*) AS hours,
           TRY_CAST(sum(total_flow_veh) AS DECIMAL(14, 2)) AS flow,
           TRY_CAST(sum(delay_veh_hours) AS DECIMAL(14, 3)) AS delay
    FROM dated
    GROUP BY station_id, freeway, direction_of_travel, district_sk, full_date
)
SELECT strftime(full_date, '%Y%m%d')::INT AS posted_date_sk, full_date,
       if(year(full_date) = 1900, 'Unknown', strftime(full_date, '%a')) AS day_name, holiday_name,
       sum(hours)::BIGINT AS hourly_rows,
       if(year(full_date) IN (1900, 2022, 2023, 2024), 0, sum(hours))::BIGINT AS moved_rows,
       count(*) AS daily_rows, sum(flow)::DECIMAL(26, 2) AS total_flow_veh,
       sum(delay)::DECIMAL(26, 3) AS total_delay_veh_hours
FROM station_days
LEFT JOIN holidays ON holiday_date = full_date
GROUP BY full_date, holiday_name
