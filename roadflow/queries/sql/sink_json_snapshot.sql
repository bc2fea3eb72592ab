SELECT zone, avg(vehicle_count) AS avg_vehicle_count, avg(occupancy_rate) AS avg_occupancy_rate,
       TIMESTAMP '2024-01-31 00:00:00' AS processing_time
FROM archive
GROUP BY zone
