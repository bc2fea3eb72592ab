SELECT hour_start AS window_start, hour_start + INTERVAL 1 HOUR AS window_end, zone, count(*) AS n_readings,
       avg(vehicle_count) AS avg_vehicle_count, avg(occupancy_rate) AS avg_occupancy_rate
FROM timed
GROUP BY ALL
