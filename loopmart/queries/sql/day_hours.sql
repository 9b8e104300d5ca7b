SELECT h::INT AS hour_sk, printf('%02d:00', h) AS hour_label,
       CASE WHEN h < 6 OR h > 21 THEN 'OVERNIGHT' WHEN h < 9 THEN 'AM_PEAK' WHEN h < 15 THEN 'MIDDAY'
            WHEN h < 19 THEN 'PM_PEAK' ELSE 'EVENING' END AS peak_period,
       peak_period LIKE '%PEAK' AS is_peak, h >= 6 AND h < 20 AS is_daylight_approx
FROM range(24) hours(h)
