-- The three statistics over the whole lake, stacked.
SELECT 'zone_stats' AS snapshot, zone, NULL::VARCHAR AS road_id, NULL::VARCHAR AS road_type,
       avg(vehicle_count) AS avg_vehicle_count, avg(occupancy_rate) AS avg_occupancy_rate
FROM landed GROUP BY zone
UNION ALL BY NAME
SELECT 'road_stats' AS snapshot, road_id, road_type, avg(average_speed) AS avg_speed
FROM landed GROUP BY road_id, road_type
UNION ALL BY NAME
SELECT 'congestion_stats' AS snapshot, zone, count(*) AS congestion_events
FROM landed WHERE occupancy_rate > 20 GROUP BY zone
