SELECT zone, avg(vehicle_count) AS avg_vehicle_count, avg(occupancy_rate) AS avg_occupancy_rate
FROM archive
GROUP BY zone
