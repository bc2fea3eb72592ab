SELECT message_id, sensor_id, road_id, road_type, zone, vehicle_count, average_speed, occupancy_rate, event_time
FROM live m
WHERE NOT EXISTS (SELECT 1 FROM landed l
                  WHERE l.event_time = m.event_time AND l.sensor_id IS NOT DISTINCT FROM m.sensor_id)
QUALIFY message_id = min(message_id) OVER (PARTITION BY sensor_id, event_time)
