SELECT zone, road_id, road_type, count(*) AS n_readings, avg(vehicle_count) AS avg_vehicle_count,
       avg(average_speed) AS avg_speed, avg(occupancy_rate) AS avg_occupancy_rate,
       count(*) FILTER (occupancy_rate > 20) AS congestion_events,
       max(CASE WHEN landed_at < '2024-01-24' THEN 1 WHEN landed_at < '2024-01-27' THEN 2 ELSE 3 END) AS last_load
FROM landed
GROUP BY ALL
