SELECT zone, count(*) AS congestion_events, TIMESTAMP '2024-01-31 00:00:00' AS processing_time
FROM archive
WHERE occupancy_rate > 20
GROUP BY zone
