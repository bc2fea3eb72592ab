SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, zone, count(*) AS n_readings,
       avg(vehicle_count) AS avg_vehicle_count, avg(occupancy_rate) AS avg_occupancy_rate
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, event_ts) - to_minutes(5 * back) AS window_start
      FROM timed, range(12) steps (back))
GROUP BY ALL
