WITH placed AS (
    SELECT delay_veh_hours AS delay, row_number() OVER (ORDER BY delay_veh_hours DESC) AS i,
           count(*) OVER () AS n
    FROM hourly_facts
    WHERE delay_veh_hours > 0
), bands AS (
    SELECT ((100 * i + n - 1) // n)::INT AS percent_band, count(*) AS hourly_rows,
           min(delay) AS min_delay, max(delay) AS max_delay, sum(delay)::DECIMAL(24, 3) AS total_delay
    FROM placed
    GROUP BY ALL
)
SELECT *, sum(total_delay) OVER (ORDER BY percent_band) / sum(total_delay) OVER () AS cumulative_share
FROM bands
