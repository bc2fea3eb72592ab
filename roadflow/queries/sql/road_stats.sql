SELECT road_id, road_type, avg(average_speed) AS avg_speed FROM archive GROUP BY ALL
