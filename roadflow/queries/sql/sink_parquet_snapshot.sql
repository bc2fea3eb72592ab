SELECT road_id, road_type, avg(average_speed) AS avg_speed, TIMESTAMP '2024-01-31 00:00:00' AS processing_time
FROM archive
GROUP BY road_id, road_type
