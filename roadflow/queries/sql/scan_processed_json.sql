SELECT capture_id, folder, zone, avg_vehicle_count, avg_occupancy_rate,
       NULL::VARCHAR AS road_id, NULL::VARCHAR AS road_type, NULL::DOUBLE AS avg_speed, processing_time
FROM records WHERE folder = 'zone_stats'
UNION ALL BY NAME
SELECT capture_id, folder, road_id, road_type, avg_speed, processing_time
FROM records WHERE folder = 'road_stats'
