SELECT strftime(d, '%Y%m%d')::INT AS date_sk, d::DATE AS full_date, year(d)::INT AS year,
       quarter(d)::INT AS quarter, month(d)::INT AS month, strftime(d, '%b') AS month_name,
       day(d)::INT AS day_of_month, dayofweek(d)::INT AS day_of_week, strftime(d, '%a') AS day_name,
       week(d)::INT AS week_of_year, isodow(d) > 5 AS is_weekend
FROM generate_series(DATE '2015-01-01', DATE '2030-12-31', INTERVAL 1 DAY) days(d)
UNION ALL
SELECT 19000101, DATE '1900-01-01', 1900, 1, 1, 'Unknown', 1, 1, 'Unknown', 1, false
