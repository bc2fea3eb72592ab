SELECT road_id, road_type, avg_speed, processing_time, min(processing_time) OVER road AS first_published
FROM road_points
WINDOW road AS (PARTITION BY road_id, road_type)
QUALIFY processing_time = max(processing_time) OVER road
