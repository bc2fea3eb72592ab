WITH admitted AS (
    SELECT *, date_trunc('hour', event_ts) AS window_start, window_start + INTERVAL 1 HOUR AS window_end
    FROM live
    WHERE event_ts <= broker_time AND broker_time < window_end + INTERVAL 10 MINUTE
)
SELECT window_start, window_end, zone, sum(vehicle_count)::BIGINT AS total_vehicles
FROM admitted
WHERE window_end <= (SELECT max(event_ts) - INTERVAL 10 MINUTE FROM admitted)
GROUP BY ALL
