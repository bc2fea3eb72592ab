SELECT zone, count(*) AS congestion_events FROM archive WHERE occupancy_rate > 20 GROUP BY zone
