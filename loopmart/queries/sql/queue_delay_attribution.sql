WITH RECURSIVE walk(station_id, sample_datetime, delay, reached, steps) AS (
    SELECT station_id, sample_datetime, delay_veh_hours, station_id, 0 FROM congested_facts
    UNION ALL
    SELECT w.station_id, w.sample_datetime, delay, c.station_id, steps + 1
    FROM walk w
    JOIN downstream_links l ON l.station_id = w.reached
    JOIN congested_facts c
      ON c.station_id = l.downstream_station_id AND c.sample_datetime = w.sample_datetime
), heads AS (
    SELECT station_id, sample_datetime, delay, arg_max(reached, steps) AS head FROM walk GROUP BY ALL
), queues AS (
    SELECT head, sample_datetime, count(*) AS size, sum(delay) AS caused,
           sum(delay) FILTER (station_id = head) AS own
    FROM heads
    GROUP BY ALL
)
SELECT head AS head_station_id, year(sample_datetime)::INT AS year, count(*) AS queues,
       max(size) AS max_queue_stations, sum(own)::DECIMAL(24, 3) AS own_delay_veh_hours,
       sum(caused)::DECIMAL(24, 3) AS caused_delay_veh_hours
FROM queues
GROUP BY ALL
