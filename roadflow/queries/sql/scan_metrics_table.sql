SELECT zone, avg_vehicle_count, avg_occupancy_rate, processing_time
FROM zone_history
WHERE processing_time BETWEEN '2024-01-08' AND '2024-01-14'
