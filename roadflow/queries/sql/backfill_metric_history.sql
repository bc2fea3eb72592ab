WITH covered AS (
    SELECT * FROM timed
    JOIN (SELECT DISTINCT event_day + INTERVAL 1 DAY AS processing_time FROM timed) ON event_ts < processing_time
), stacked AS (
    SELECT 'zone_stats' AS snapshot, processing_time, zone,
           avg(vehicle_count) AS avg_vehicle_count, avg(occupancy_rate) AS avg_occupancy_rate
    FROM covered GROUP BY processing_time, zone
    UNION ALL BY NAME
    SELECT 'road_stats' AS snapshot, processing_time, road_id, road_type, avg(average_speed) AS avg_speed
    FROM covered GROUP BY processing_time, road_id, road_type
    UNION ALL BY NAME
    SELECT 'congestion_stats' AS snapshot, processing_time, zone, count(*) AS congestion_events
    FROM covered WHERE occupancy_rate > 20 GROUP BY processing_time, zone
)
SELECT snapshot, zone, road_id, road_type, avg_vehicle_count, avg_occupancy_rate, avg_speed,
       congestion_events, processing_time
FROM stacked
